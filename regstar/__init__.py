"""regstar: a Spark pipeline for vehicle-registration exports.

It lands JSON export documents, flattens, cleanses, deduplicates and quarantines
their positional records, builds master tables and a silver table, a star schema
with five marts, and serves metrics, quality reports and partner overlap counts,
in batch or refreshed by Structured Streaming as documents arrive.
"""
