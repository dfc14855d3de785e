"""A landing folder that stays small: documents are loaded as they land, then archived.

What was loaded is known by where a file is, not by a list of names, so nothing grows with
the years, late files count like any other, and a name may be delivered again. Each trigger

1. moves the landed files to a folder of its own under ``loading``,
2. appends them to the bronze table in one commit, under that folder's name,
3. moves the folder to the archive.

After a stop, the next trigger finishes what it finds under ``loading``: a folder that was
committed is only archived. All folders must be on one file system.
"""

from __future__ import annotations

import time
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstar.functions.times import run_time
from regstar.plans.shared_tables import SharedTables
from regstar.sources import landing


class ArchivingLoader:
    """Loads the documents of a landing folder. One loader at a time may work on a folder."""

    def __init__(self, spark: SparkSession, landing_folder: str, work: str, archive: str):
        self.spark, self.landing, self.archive = spark, landing_folder.rstrip("/"), archive.rstrip("/")
        self.loading = f"{work.rstrip('/')}/loading"
        self.tables = SharedTables(spark, work)
        self._paths = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._paths(self.landing).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _entries(self, folder: Any) -> list[Any]:
        return list(self._system.listStatus(folder)) if self._system.exists(folder) else []

    def _landed(self, folder: Any) -> list[Any]:
        """Paths of all landed files. Names that start with '_' or '.' are uploads still going on."""
        found = []
        for entry in self._entries(folder):
            if entry.getPath().getName()[0] not in "_.":
                found += self._landed(entry.getPath()) if entry.isDirectory() else [entry.getPath()]
        return found

    def _move(self, source: Any, target: str) -> None:
        to = self._paths(target)
        self._system.mkdirs(to.getParent())
        if not self._system.rename(source, to):
            raise OSError(f"could not move {source} to {target}")

    def _finish(self, batch: str) -> None:
        """Load a folder's documents, unless that is done, and archive it."""
        folder = f"{self.loading}/{batch}"
        if self.tables.find(batch) is None:
            self.tables.append(batch, {"documents": landing.read_documents(self.spark, folder, run_time())})
        self._move(self._paths(folder), f"{self.archive}/{batch}")

    def load(self) -> int:
        """One trigger: finish what an earlier one left, then load what has landed; returns its files."""
        for left in sorted(e.getPath().getName() for e in self._entries(self._paths(self.loading))):
            self._finish(left)
        files = self._landed(self._paths(self.landing))
        if files:
            batch = f"{run_time():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
            root = self._system.makeQualified(self._paths(self.landing)).toUri().getPath().rstrip("/")
            for file in files:
                self._move(file, f"{self.loading}/{batch}{file.toUri().getPath().removeprefix(root)}")
            self._finish(batch)
        return len(files)

    def run(self, interval: float = 300, triggers: int | None = None) -> None:
        """Load every ``interval`` seconds, for good or a number of times."""
        while triggers is None or triggers > 0:
            self.load()
            triggers = triggers and triggers - 1
            if triggers != 0:
                time.sleep(interval)

    def deliveries(self) -> DataFrame:
        """One row per loaded file: file_name, delivery (1 for the first of that name) and records_loaded."""
        loaded = self.tables.read("documents")
        counts = landing.bronze_record_counts(loaded.withColumn("load_timestamp", F.col("before")))
        order = Window.partitionBy("file_name").orderBy("load_timestamp")
        return counts.select("file_name", F.row_number().over(order).cast("bigint").alias("delivery"),
                             F.col("record_count").alias("records_loaded"))
