"""Vehicles covered by a recall list, looked up in a register stored by VIN prefix.

The register is stored in buckets of VIN prefixes, so a lookup of few prefixes reads few
files. Large buckets, as of a prefix that a tenth of all vehicles share, are several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 256
NOTICE_COLUMNS = ["dol_vehicle_id", "vin_partial", "make", "model", "model_year", "county", "city", "state_code",
                  "zip_code"]


def vin_key(vin: Column) -> Column:
    """What two prefixes must share to match: case and surrounding spaces don't count, and empty ones never match."""
    return F.nullif(F.upper(F.trim(vin)), F.lit(""))


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def store_register(stage: DataFrame, folder: str) -> None:
    """Store all vehicles that have a VIN prefix for lookups by it."""
    rows = stage.select(*NOTICE_COLUMNS, vin_key(F.col("vin_partial")).alias("vin_key")).where("vin_key is not null")
    rows = rows.withColumn("bucket", _bucket(F.col("vin_key")))
    rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)


def recall_list(partner: DataFrame, campaign: str) -> DataFrame:
    """The campaign's distinct prefixes as (vin_key)."""
    return partner.where(F.col("campaign_id") == campaign).select(
        vin_key(F.col("vin_partial")).alias("vin_key")).where("vin_key is not null").distinct()


def _needed(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """The register's buckets that can hold a listed prefix; at most ``BUCKETS`` numbers reach the driver."""
    buckets = [r[0] for r in listed.select(_bucket(F.col("vin_key"))).distinct().collect()]
    schema = ", ".join(f"{c} {'bigint' if c == 'model_year' else 'string'}" for c in NOTICE_COLUMNS)
    register = spark.read.schema(f"{schema}, vin_key string, bucket int").parquet(folder)
    return register.where(F.col("bucket").isin(buckets))


def recalled_vehicles(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """Every registered vehicle with a listed prefix, once, with the place to send the notice to."""
    return _needed(spark, folder, listed).join(listed, "vin_key", "left_semi").select(*NOTICE_COLUMNS)


def prefixes_without_vehicles(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """Listed prefixes that no registered vehicle has."""
    return listed.join(_needed(spark, folder, listed), "vin_key", "left_anti")
