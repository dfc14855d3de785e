"""The landing folder: listings and raw JSON export documents."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar import domain as d
from regstar.functions.times import ntz


def match_listing(listing: DataFrame, pattern: str = d.LANDING_PATTERN) -> DataFrame:
    """Listed files whose whole name matches a LIKE pattern ('%', '_'), ignoring case."""
    return listing.where(F.col("file_name").ilike(pattern)).select(
        "file_name", F.col("size_bytes").alias("file_size_bytes"), "last_modified")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """A listing of every file under ``folder``: relative name, size and modification time.

    Reads only file metadata (the content column is never selected).
    """
    root = folder.rstrip("/")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return listed.select(
        _relative(F.col("path"), root).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))


def landing_reconciliation(listing: DataFrame, documents: DataFrame) -> DataFrame:
    """Each export in the landing folder or the bronze table, with its loads and a status.

    An export is a listed '.json' file named after the register, ignoring case; loaded
    files are matched by their exact name. The delay from a file's last change to its
    first load is negative if the file changed afterwards.
    """
    loads = documents.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loads"), F.count_if(F.col("meta").isNull()).alias("unreadable_loads"),
        F.min("load_timestamp").alias("first_load"))
    listed = listing.select("file_name", "size_bytes", "last_modified", F.lit(True).alias("_listed"))
    lowered = F.lower("file_name")
    both = listed.join(loads, "file_name", "full").where(
        F.col("loads").isNotNull() | (lowered.contains(d.EXPORT_NAME) & lowered.endswith(".json")))
    status = (F.when(F.col("_listed").isNull(), "NOT LISTED").when(F.col("loads").isNull(), "NOT LOADED")
               .when(F.col("unreadable_loads") == F.col("loads"), "UNREADABLE")
               .when(F.col("loads") > 1, "LOADED AGAIN").otherwise("LOADED"))
    # The difference of two times without a zone, whatever the session's zone is.
    delay = F.col("first_load") - F.col("last_modified")
    seconds = sum(F.extract(F.lit(part), delay).cast("decimal(20,6)") * size
                  for part, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return both.select("file_name", status.alias("status"), "size_bytes", "last_modified",
                       *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loads", "unreadable_loads")],
                       "first_load", seconds.cast("double").alias("delay_seconds"))


def _relative(path_col, root: str):
    """Path relative to the landing root, whatever URI scheme prefix the listing adds."""
    tail = root.split(":", 1)[-1].lstrip("/")
    return F.regexp_replace(path_col, r"^.*?/" + re.escape(tail) + "/", "")


# Schema of the metadata object of an export document.
META_SCHEMA = ("struct<view: struct<name: string, "
               "columns: array<struct<fieldName: string, dataTypeName: string>>>>")
DATA_SCHEMA = "array<array<string>>"


# Parquet settings for tables of whole documents. A reader holds up to a row group of them at
# once, uncompressed and several times over, so a row group ends after 256 KB of compressed
# documents, which is checked after every document. Most then hold one or two.
DOCUMENT_FILES = {"parquet.block.size": 256 << 10, "parquet.page.size.row.check.min": 1,
                  "parquet.page.size.row.check.max": 1}

# What a listing of whole files holds, in batch and as a stream.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _json_text() -> Column:
    """A file's content as text; a byte order mark at its start doesn't count."""
    marked = F.substring("content", 1, 3) == F.lit(b"\xef\xbb\xbf")
    return F.when(marked, F.expr("substring(content, 4)")).otherwise(F.col("content")).cast("string")


def _problem(text: Column, parsed: Column) -> Column:
    """Why a text isn't exactly one JSON value; NULL if it is.

    A parser stops at the end of the first value and ignores what follows. Inside an array
    only a comma or a square bracket may follow a value, inside an object only a comma or
    a brace, so a text that is alone in both has nothing after its value.
    """
    alone = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & (F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))))
    return (F.when(~F.is_valid_utf8(text), "the text is not UTF-8")
             .when(F.trim(text) == "", "the file is blank")
             .when(parsed.isNull(), "the JSON value is malformed, breaks off or repeats a key")
             .when(~F.coalesce(alone, F.lit(False)), "there is text after the end of the JSON value"))


def _parsed(files: DataFrame, root: str) -> DataFrame:
    """file_name, modified_at, parsed and problem of whole files."""
    texts = files.select(_relative(F.col("path"), root).alias("file_name"),
                         F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), _json_text().alias("text"))
    parsed = texts.withColumn("parsed", F.try_parse_json("text"))
    return parsed.withColumn("problem", _problem(F.col("text"), F.col("parsed"))).drop("text")


def _whole_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)


def malformed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` that would make a load abort, with what is wrong with it.

    All files are checked in one run, whatever is wrong with some; nothing is loaded. Files
    of no bytes hold no document: a load passes over them, so they are not listed.
    """
    root = folder.rstrip("/")
    return _parsed(_whole_files(spark, root), root).where(F.col("problem").isNotNull()).select("file_name", "problem")


def read_documents(spark: SparkSession, folder: str, now) -> DataFrame:
    """One bronze row per JSON document under ``folder``, kept whole as a variant.

    Each file must be exactly one JSON value; a document that is JSON null gives a NULL
    raw_data. Any other file fails the read, so a load either takes every file or none.
    file_name is the path relative to ``folder``; load_timestamp is the run's time.
    """
    root = folder.rstrip("/")
    return document_rows(_whole_files(spark, root), root, ntz(now))


def document_rows(files: DataFrame, root: str, load_ts: Column) -> DataFrame:
    """(file_name, raw_data, load_timestamp, modified_at) of whole files under ``root``."""
    refused = F.raise_error(F.concat(F.lit("malformed document "), "file_name", F.lit(": "), "problem"))
    document = F.when(F.col("problem").isNotNull(), refused.cast("variant")).when(
        ~F.is_variant_null("parsed"), F.col("parsed"))
    return _parsed(files, root).select("file_name", document.alias("raw_data"), load_ts.alias("load_timestamp"),
                                       "modified_at")


def append_bronze(documents: DataFrame, bronze_path: str) -> None:
    """Append loaded documents to the bronze table; a failed read commits nothing."""
    documents.write.mode("append").options(**DOCUMENT_FILES).parquet(bronze_path)


def bronze_log(bronze: DataFrame) -> DataFrame:
    """The landing-log view of bronze rows: file_name, load_timestamp and parsed metadata."""
    return bronze.select(
        "file_name", "load_timestamp",
        F.try_variant_get(F.col("raw_data"), "$.meta", META_SCHEMA).alias("meta"))


def bronze_flat(bronze: DataFrame) -> DataFrame:
    """Flattened records of bronze rows: one row per element of each document's data array."""
    data = F.try_variant_get(F.col("raw_data"), "$.data", DATA_SCHEMA)
    return bronze.select("file_name", "load_timestamp",
                         F.posexplode(data).alias("record_index", "record")) \
        .select("file_name", "load_timestamp", F.col("record_index").cast("bigint"), "record")


def bronze_record_counts(bronze: DataFrame) -> DataFrame:
    """Per bronze row, ``record_count``: the records in its data (NULL for a NULL document)."""
    data = F.try_variant_get(F.col("raw_data"), "$.data", DATA_SCHEMA)
    return bronze.select("file_name", "load_timestamp",
                         F.when(F.col("raw_data").isNotNull(),
                                F.coalesce(F.array_size(data), F.lit(0))).cast("bigint")
                         .alias("record_count"))
