"""Named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "ev_documents"
RECORDS = "ev_records"
PARTNER_VINS = "partner_vins"
CHAT_QUESTIONS = "chat_questions"
LANDING_FILES = "landing_files"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Landing log: one row per loaded document (file_name, load_timestamp, meta)."""
    return read_table(spark, folder, DOCUMENTS)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of each document's data array (file_name, record_index, record)."""
    return read_table(spark, folder, RECORDS)
