"""Arrival-triggered refresh of the pipeline with Structured Streaming."""
