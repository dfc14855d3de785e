"""Documents to training tokens: identify, deduplicate, mix and encode a corpus.

Every stage takes (spark, docs, folder) and returns the documents it keeps, with their
columns as they came; the last returns token ids and places in the mixed order. ``run`` writes each stage's result as
Parquet under the session's checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar.llm import exact_dedup, language_id, sentencepiece_bpe, simhash_dedup, source_mixing
from regstar.llm.queries import piece_model, read_table
from regstar.llm.storage import stored


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``__key``: the id, or a hash of the text above all ids for documents without one."""
    hashed = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), hashed))


def with_place(docs: DataFrame) -> DataFrame:
    """Add each document's ``slot`` and ``place`` in the mixed order, and ``__key``; equal documents get equal places."""
    keyed = with_key(docs)
    places = source_mixing.mix_sources(keyed.select("__key", "source"), key="__key")
    places = places.groupBy("__key").agg(F.min(F.struct("slot", "place")).alias("__at"))
    return keyed.join(places, "__key").select("*", "__at.slot", "__at.place").drop("__at")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, as they hold no words, and name the language of the others."""
    model = language_id.fit_languages(docs)
    if not model.labels:  # nothing to learn from: only texts without letters are known to hold no words
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    told = language_id.with_language(docs, model, lang="__lang", score="__share")
    told = told.filter(F.col("__lang") != language_id.UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "__lang")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each text, white space aside."""
    return exact_dedup.exact_duplicates(docs).filter("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked.

    Of a group, documents with an id are kept before those without.
    """
    keyed = with_key(docs)
    found = simhash_dedup.near_duplicates(keyed, key="__key", shingle=3, distance=3)
    first = found.filter(F.col("__key") == F.col("component_id")).select("__key")
    return keyed.join(first, "__key", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all documents in an order that holds the sources at their target weights."""
    return with_place(docs).repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of each document's whole text, with an end id, and its place in the mixed order.

    Files are read back in any order, so the result is to be sorted by ``slot`` and ``place``.
    """
    placed = with_place(docs).select("doc_id", "lang", "source", "text", "slot", "place")
    coded = sentencepiece_bpe.encode(placed, piece_model())
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", "slot", "place")


STAGES = [("language identification", identify_languages),
          ("exact deduplication", drop_exact_copies),
          ("near deduplication", drop_near_copies),
          ("source mixing", mix_sources),
          ("piece encoding", encode_pieces)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the token ids of the documents kept."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
