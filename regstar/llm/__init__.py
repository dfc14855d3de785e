"""Operators that prepare training data for language models.

Each module holds one operator over Spark DataFrames: chat formatting, source mixing,
SentencePiece encoding, sharding, HTML extraction, embedding, SimHash and exact
deduplication, training-order output and language identification. ``queries`` applies
them to a folder of Parquet tables.
"""
