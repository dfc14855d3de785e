"""Batch builds that write the pipeline's tables, as a scheduled refresh does.

Each step fully refreshes its tables (overwrite) under one build folder and reads
them back, so later steps start from stored tables: the lineage is cut, a lost
executor only repeats tasks of the step it ran, and Spark sizes joins against
small stored tables from their file statistics.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from regstar.functions.times import run_time
from regstar.operators import cleanse
from regstar.plans.audit import AuditLog
from regstar.plans.batch import MART_NAMES, Pipeline
from regstar.plans.parallel import run_all
from regstar.sources import bronze, partners, tables, workspace


class BatchBuild:
    """Stage, masters, silver and gold of one run, written under ``root``."""

    def __init__(self, spark: SparkSession, folder: str | None, root: str | None = None,
                 now: datetime | None = None, pipeline: Pipeline | None = None):
        self.spark = spark
        self.folder = folder
        self.root = (root or workspace.new_workspace(spark, "build")).rstrip("/")
        self.p = pipeline or Pipeline.from_folder(spark, folder, now)
        self.done: set[str] = set()

    @classmethod
    def of(cls, pipeline: Pipeline, root: str) -> "BatchBuild":
        """A build of an already wired pipeline (for example over streamed bronze rows)."""
        return cls(pipeline.spark, None, root, pipeline=pipeline)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def _write(self, name: str, df: DataFrame, install: bool = True) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}")
        stored = self.read(name)
        if install:
            self.p.__dict__[name] = stored
        return stored

    def _write_all(self, frames: dict[str, DataFrame], install: bool = True) -> None:
        """Write independent tables concurrently."""
        run_all({n: (lambda n=n, df=df: self._write(n, df, install)) for n, df in frames.items()})

    def build_stage(self) -> DataFrame:
        """Refresh the stage and quarantine tables; returns the stored cleanse summary."""
        if "stage" not in self.done:
            started = run_time()
            self._write_all({"stage": self.p.stage, "rejected": self.p.rejected})
            summary = cleanse.cleanse_summary(self.read("stage"), self.read("rejected"),
                                              started, run_time())
            self._write("cleanse_summary", summary, install=False)
            self.done.add("stage")
        return self.read("cleanse_summary")

    def build_masters(self) -> None:
        """Refresh the four master tables."""
        if "masters" not in self.done:
            # One scan of the records for all four masters: store their distinct
            # values first, then number each master from that small table.
            self._write("master_groups", self.p.master_groups)
            self._write_all(self.p.masters)
            self.done.add("masters")

    def build_silver(self) -> DataFrame:
        """Write silver, then run the silver tests on it; returns the stored test report."""
        if "silver" not in self.done:
            self.build_stage()
            self.build_masters()
            self._write("silver", self.p.silver)
            self._write("silver_tests", self.p.silver_tests(), install=False)
            self.done.add("silver")
        return self.read("silver_tests")

    def build_gold(self) -> DataFrame:
        """Write the dimensions, fact and marts together, then the gold tests on them."""
        if "gold" not in self.done:
            self.build_stage()
            self._write_all({n: getattr(self.p, n) for n in
                             ("dim_vehicle", "dim_geography", "dim_utility", "dim_date")})
            self._write("fact", self.p.fact)
            self._write_all({n: self.p.mart(n) for n in MART_NAMES}, install=False)
            gold = {"dim_date": self.read("dim_date"), "dim_vehicle": self.read("dim_vehicle"),
                    "dim_geography": self.read("dim_geography"),
                    "dim_utility": self.read("dim_utility"), "fact": self.read("fact")}
            gold.update({m: self.read(m) for m in MART_NAMES})
            self._write("gold_tests", self.p.gold_tests(gold), install=False)
            self.done.add("gold")
        return self.read("gold_tests")

    def load_audit(self) -> DataFrame:
        """Record each document load not recorded yet in the audit log; returns the log."""
        log = AuditLog(self.spark, f"{self.root}/audit")
        log.record_loads(bronze.documents_with_counts(tables.documents(self.spark, self.folder),
                                                      tables.records(self.spark, self.folder)))
        return log.rows()

    def partner_list(self) -> DataFrame:
        """Write accepted partner rows and quarantine the rest; returns the accepted table."""
        partners.write_partner_list(tables.read_table(self.spark, self.folder, tables.PARTNER_VINS),
                                    f"{self.root}/partner", f"{self.root}/partner_quarantine")
        return self.read("partner")
