"""Compositions of operators: the batch pipeline, publishing and named jobs."""
