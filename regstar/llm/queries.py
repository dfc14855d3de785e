"""The operators over a folder of Parquet tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar.llm import (embedding_dedup, exact_dedup, html_extraction, language_id, sentencepiece_bpe, sharding,
                         simhash_dedup, source_mixing, training_order, warc)
from regstar.llm.storage import stored
from regstar.llm.workers import send_package
from regstar.sources.workspace import new_workspace

#: The model's file name in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the folder's tables; the operators' code is sent to the workers first."""
    send_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in an order that mixes the sources at tempered weights."""
    return source_mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = sentencepiece_bpe.encode(docs, piece_model())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(sentencepiece_bpe.decoded(F.col("ids"), piece_model()), 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards that hold the same mixture of sources and as many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.stratified_shards(docs, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_extraction.extract_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicate links and group of every embedding."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text, white space aside."""
    found = exact_dedup.exact_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = language_id.fit_languages(docs.filter("not held_out"))
    return language_id.with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Index of all documents' token sequences, written as binary shards in training order."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return training_order.materialise(docs, new_workspace(spark, "training-shards"), piece_model())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of every page's payload as read back from web archives, copies as revisits."""
    archives = new_workspace(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    payload, key = F.col("payload"), warc.record_key(F.col("id")).cast("long")
    found = stored(warc.read_archives(spark, archives).select(
        "id", "type", "refers_to", key.alias("page_id"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        warc.payload_digest(payload).alias("payload_digest")), "archived-payloads")
    # A revisit's payload is that of the response it refers to. Rows may share a response's id.
    # Stored, so that Spark can split the join where many pages refer to one.
    held = stored(found.filter("type = 'response'").groupBy(F.col("id").alias("held")).agg(
        F.first("payload_bytes").alias("held_bytes"), F.first("payload_digest").alias("held_digest")), "held-payloads")
    both = found.join(held, F.col("refers_to") == F.col("held"), "left")
    return both.select("page_id", F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"),
                       F.coalesce("payload_digest", "held_digest").alias("payload_digest"),
                       F.col("type").alias("record_type"),
                       warc.record_key(F.col("refers_to")).cast("long").alias("refers_to"))
