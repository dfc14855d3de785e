"""Bronze layer: landed documents and their positional records.

A bronze row is one load of one document. In the table form the documents'
metadata (``ev_documents``) and their data arrays (``ev_records``, one row per
element) are stored apart, so the data is splittable Parquet rather than one
large JSON value per file. A file loaded twice is two bronze rows, and its
records appear once per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstar.domain import STATUS_SUCCESS, SLOT_EV_TYPE, SLOT_MAKE, SLOT_RANGE, SLOT_VEHICLE_ID, SLOT_VIN
from regstar.functions.keys import number_rows
from regstar.functions.records import slot
from regstar.functions.times import ntz

FLAT_COLUMNS = ["file_name", "load_timestamp", "record_index", "record"]


def loaded_documents(documents: DataFrame) -> DataFrame:
    """Bronze rows that hold a document (a NULL payload holds no records)."""
    return documents.where(F.col("meta").isNotNull()).select("file_name", "load_timestamp")


def flatten_records(documents: DataFrame, records: DataFrame) -> DataFrame:
    """One row per record of each bronze row, with its 0-based position and load time.

    Records are joined to their loads by file name; a reloaded file yields its
    records once per load. The join is on the file name only, so Spark may
    broadcast the load log when it is small and shuffle both sides otherwise.
    """
    loads = loaded_documents(documents)
    return records.join(loads, "file_name").select(*FLAT_COLUMNS)


def column_catalog(documents: DataFrame) -> DataFrame:
    """Declared columns of every bronze row by position, from its embedded metadata."""
    exploded = documents.select(
        "file_name", "load_timestamp",
        F.posexplode(F.col("meta.view.columns")).alias("col_position", "col"))
    return exploded.select(
        "file_name", "load_timestamp",
        F.col("col_position").cast("bigint").alias("col_position"),
        F.col("col.fieldName").alias("field_name"),
        F.col("col.dataTypeName").alias("data_type_name"))


def preview_records(flat: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` records of every bronze row, for a visual check of a load."""
    return flat.where(F.col("record_index") < F.lit(n)).select(*FLAT_COLUMNS)


def peek_fields(flat: DataFrame, index: int = 0) -> DataFrame:
    """Five raw identifying slots of the record at ``index`` in every bronze row."""
    rec = F.col("record")
    return flat.where(F.col("record_index") == F.lit(index)).select(
        "file_name", "load_timestamp",
        slot(rec, SLOT_VIN).alias("vin_partial"),
        slot(rec, SLOT_MAKE).alias("make"),
        slot(rec, SLOT_EV_TYPE).alias("ev_type"),
        slot(rec, SLOT_RANGE).alias("electric_range"),
        slot(rec, SLOT_VEHICLE_ID).alias("dol_vehicle_id"))


def record_counts(records: DataFrame) -> DataFrame:
    """Number of records per file name (partial counts are combined before the shuffle)."""
    return records.groupBy("file_name").agg(F.count(F.lit(1)).alias("record_count"))


def documents_with_counts(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Bronze rows with their record count: NULL for a NULL payload, else 0 or more."""
    counts = record_counts(records)
    return (documents.join(counts, "file_name", "left")
                     .withColumn("record_count",
                                 F.when(F.col("meta").isNotNull(),
                                        F.coalesce(F.col("record_count"), F.lit(0)))
                                 .cast("bigint")))


def load_summary(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Document count, greatest dataset name, largest record count and latest load."""
    docs = documents_with_counts(documents, records)
    return docs.agg(
        F.count(F.lit(1)).alias("document_count"),
        F.max(F.col("meta.view.name")).alias("dataset_name"),
        F.max("record_count").alias("max_record_count"),
        F.max("load_timestamp").alias("latest_load"))


def audit_rows(loads: DataFrame, now) -> DataFrame:
    """One audit row per load (file_name, load_timestamp, record_count), in order of load time."""
    docs = loads.select("file_name", "load_timestamp", "record_count")
    numbered = number_rows(docs, ["load_timestamp", "file_name", "record_count"], "audit_id")
    return numbered.select(
        "audit_id",
        F.col("load_timestamp").alias("load_start_time"),
        ntz(now).alias("load_end_time"),
        "file_name",
        F.col("record_count").alias("records_loaded"),
        F.lit(0).cast("bigint").alias("records_failed"),
        F.lit(STATUS_SUCCESS).alias("load_status"))
