"""One lasting audit log of document loads and refresh runs."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar import domain as d
from regstar.functions.times import ntz, run_time
from regstar.plans.shared_tables import SharedTables
from regstar.sources import bronze

AUDIT_COLUMNS = ["audit_id", "load_start_time", "load_end_time", "file_name", "records_loaded",
                 "records_failed", "load_status"]


def numbered_log(tables: SharedTables, name: str = "log") -> DataFrame:
    """A log's rows; their ids count on from those of earlier commits."""
    rows = tables.read(name)
    if rows is None:
        raise ValueError("nothing has been recorded yet")
    return rows.withColumn("audit_id", (F.col("audit_id") + F.col("before")).cast("bigint"))


class AuditLog:
    """Audit rows under one folder; ids count on from those of earlier runs.

    A load is known by its file name and time, a refresh by its run id. What is recorded
    already is skipped, so repeating a finished load or refresh adds nothing. Any number
    of processes may write at once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.tables = spark, SharedTables(spark, folder)

    def rows(self) -> DataFrame:
        """The whole log."""
        return numbered_log(self.tables).select(*AUDIT_COLUMNS)

    def record_loads(self, loads: DataFrame) -> None:
        """Record loads (file_name, load_timestamp, record_count) in order of their time."""
        while True:
            before, known = len(self.tables.commits()), self.tables.read("log")
            new = loads
            if known is not None:
                same = (loads["file_name"] == known["file_name"]) & (loads["load_timestamp"] == known["load_start_time"])
                new = loads.join(known.where(F.col("file_name") != d.RUN_AUDIT_NAME), same, "left_anti")
            staged = self.tables.stage({"log": bronze.audit_rows(new, run_time())})
            # If another process has written meanwhile, it may have recorded some of these loads.
            if self.tables.commit(f"loads {uuid.uuid4().hex}", staged, after=before):
                return

    def has_run(self, run_id: int | str) -> bool:
        return self.tables.find(f"run {run_id}") is not None

    def record_run(self, run_id: int | str, fact: DataFrame | int, started_at: datetime, ended_at: datetime) -> bool:
        """Record a refresh with the fact's row count; False if the run was recorded before."""
        if self.has_run(run_id):
            return False
        rows = self.spark.range(1).select(F.lit(fact).alias("n")) if isinstance(fact, int) else \
            fact.agg(F.count(F.lit(1)).alias("n"))
        row = rows.select(
            F.lit(1).cast("bigint").alias("audit_id"), ntz(started_at).alias("load_start_time"),
            ntz(ended_at).alias("load_end_time"), F.lit(d.RUN_AUDIT_NAME).alias("file_name"),
            F.col("n").cast("bigint").alias("records_loaded"), F.lit(None).cast("bigint").alias("records_failed"),
            F.lit(d.STATUS_SUCCESS).alias("load_status"))
        return self.tables.append(f"run {run_id}", {"log": row})
