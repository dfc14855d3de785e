"""Readers for landed documents, flattened records, listings and partner lists."""
