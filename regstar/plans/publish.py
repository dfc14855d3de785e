"""Publishing gold tables to a shared location, and copying them into another format.

Publication writes every table of a set under a new version folder and only then
appends the set's manifest rows, so a reader that resolves the latest manifest
version sees a whole set, old or new, never a mix. Row counts come from
``DataFrame.observe`` during the write, not from a second scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from regstar.functions.times import ntz, run_time
from regstar.operators.fact import FACT_COLUMNS
from regstar.operators.marts import star_counts
from regstar.sources.landing import DOCUMENT_FILES

PUBLISHED_TABLES = ["fact_registrations", "dim_vehicle", "dim_geography", "dim_date",
                    "agg_yoy_growth", "agg_regional_adoption", "agg_market_share"]
MIGRATED_TABLES = ["fact_registrations", "dim_vehicle", "dim_geography", "agg_yoy_growth",
                   "agg_regional_adoption"]


# The fact's columns and types. Files can't tell them all: an empty fact has no files, and a
# year taken from a folder's name would be read as a shorter integer.
FACT_SCHEMA = """
    dol_vehicle_id string, vin_partial string, date_key bigint, vehicle_key bigint, geo_key bigint, utility_key bigint,
    electric_range_miles bigint, is_range_unknown boolean, base_msrp_usd double, is_msrp_unknown boolean,
    is_wa_record boolean, vehicle_latitude double, vehicle_longitude double, legislative_district bigint,
    bronze_row_hash string, source_file string, silver_load_ts timestamp_ntz, gold_loaded_at timestamp_ntz"""


def write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` and return the number of rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    options = DOCUMENT_FILES if any(isinstance(f.dataType, VariantType) for f in df.schema) else {}
    rows = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
    rows.options(compression="zstd", **options).save(path)
    return int(obs.get["rows"])


def publish_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table under a new version of ``target`` and append its manifest.

    Returns the manifest rows of this version: (table_name, row_count).
    """
    spark = next(iter(tables.values())).sparkSession
    target = target.rstrip("/")
    version = run_time().strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:6]
    from regstar.plans.parallel import run_all

    counts = run_all({name: (lambda name=name, df=df: write_counted(df, f"{target}/{version}/{name}"))
                      for name, df in tables.items()})
    manifest = spark.createDataFrame(
        [(version, name, n) for name, n in counts.items()],
        "version string, table_name string, row_count bigint")
    manifest.withColumn("published_at", ntz(run_time())) \
        .write.mode("append").parquet(f"{target}/_manifest")
    return spark.read.parquet(f"{target}/_manifest").where(F.col("version") == version) \
        .select("table_name", "row_count")


def published_version(spark: SparkSession, target: str) -> str | None:
    """The latest complete version in a publication target."""
    row = spark.read.parquet(f"{target.rstrip('/')}/_manifest") \
        .orderBy(F.col("published_at").desc(), F.col("version").desc()).select("version").first()
    return row["version"] if row else None


class TableSet:
    """The tables of one published version, whatever is published later."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def open_published(spark: SparkSession, target: str) -> TableSet:
    """The latest published version as a set, whose tables match one another."""
    version = published_version(spark, target)
    if version is None:
        raise ValueError("nothing has been published yet")
    return TableSet(spark, f"{target.rstrip('/')}/{version}")


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One table of the latest published version; to join several, use ``open_published``."""
    return open_published(spark, target)[name]


def registration_changes(before: TableSet, after: TableSet) -> DataFrame:
    """Registrations per state, county and short EV type in two publications, and their change.

    Each fact is joined to the dimensions of its own publication, as keys differ
    between publications.
    """
    place = ["state_code", "county", "ev_type_short"]
    sides = []
    for tables, old, new in ((before, F.col("n"), F.lit(0)), (after, F.lit(0), F.col("n"))):
        star = star_counts(tables["fact_registrations"], tables["dim_vehicle"], tables["dim_geography"])
        sides.append(star.select(*place, old.alias("_old"), new.alias("_new")))
    return sides[0].unionByName(sides[1]).groupBy(*place).agg(
        F.sum("_old").alias("registrations_before"), F.sum("_new").alias("registrations_after"),
        F.sum(F.col("_new") - F.col("_old")).alias("change"))


def write_by_year(fact: DataFrame, folder: str) -> None:
    """Store the fact with each model year in a folder of its own, replacing what was there.

    Rows are first brought together by year, and large years split among tasks, so that
    a year becomes a few files of even size.
    """
    rows = fact.hint("rebalance", "date_key").write.mode("overwrite")
    # Years that no longer occur go too, whatever the session's overwrite mode is.
    rows.option("partitionOverwriteMode", "static").partitionBy("date_key").parquet(folder)


def read_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The fact stored by ``write_by_year``; a filter on date_key reads those years' files only."""
    return spark.read.schema(FACT_SCHEMA).parquet(folder).select(*FACT_COLUMNS)


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: source_rows, target_rows, missing_rows and extra_rows as multisets.

    Both sides are stacked with a side marker and grouped by every column in one
    shuffle; NULLs group together, as in a multiset comparison.
    """
    cols = source.columns
    both = source.select(*cols, F.lit(1).alias("_s")).unionByName(
        target.select(*cols, F.lit(-1).alias("_s")))
    per_row = both.groupBy(*cols).agg(F.count_if(F.col("_s") == 1).alias("_a"),
                                      F.count_if(F.col("_s") == -1).alias("_b"))
    return per_row.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))), F.lit(0))
         .cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))), F.lit(0))
         .cast("bigint").alias("extra_rows"))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder through the cluster's file system client (works for any URI scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def migrate_tables(tables: dict[str, DataFrame], workspace: str, fmt: str = "orc") -> DataFrame:
    """Store each table, copy it into ``fmt``, reconcile, and drop the original only if equal.

    The originals are written by this call under ``workspace``, so only folders it
    made are removed. A mismatching table keeps its original. Returns one report
    row per table.
    """
    spark = next(iter(tables.values())).sparkSession
    root = workspace.rstrip("/")
    reports = []
    for name, df in tables.items():
        original, copy = f"{root}/parquet/{name}", f"{root}/{fmt}/{name}"
        df.write.mode("overwrite").parquet(original)
        spark.read.parquet(original).write.mode("overwrite").format(fmt).save(copy)
        r = reconcile(spark.read.parquet(original), spark.read.format(fmt).load(copy))
        reports.append(r.select(F.lit(name).alias("table_name"), "*"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report = report.withColumn(
        "status", F.when((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0), F.lit("OK"))
        .otherwise(F.lit("MISMATCH")))
    report.write.mode("overwrite").parquet(f"{root}/_reconcile")
    stored = spark.read.parquet(f"{root}/_reconcile")
    for row in stored.where(F.col("status") == "OK").select("table_name").collect():
        remove_path(spark, f"{root}/parquet/{row['table_name']}")
    return stored
