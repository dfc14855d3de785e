"""Published versions with a limited life, so that disk use stays level over the years.

Each publication is a version of a whole set of tables. A version that was replaced long
enough ago has no readers left and can go, as can the intermediate tables of runs that have
ended, whether they finished or broke off.

A publisher removes only what it has made itself. Expired versions of earlier processes are
reported, for an administrator to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from regstar.plans.publish import remove_path
from regstar.plans.shared_tables import Commit, SharedTables

REPORT = ("version bigint, table_name string, published_at timestamp_ntz, replaced_at timestamp_ntz, row_count bigint, "
          "removed boolean")


class Publisher:
    """Publishes sets of tables under one folder, and removes those that have expired."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.root = spark, target.rstrip("/")
        self.sets = SharedTables(spark, self.root)
        self._made: set[str] = set()  # batches published by this object
        self._runs: dict[str, bool] = {}  # folders of its runs, and whether they are still going on

    @contextmanager
    def run(self) -> Iterator[str]:
        """A new folder for the intermediate tables of one run, which may go once the run has ended."""
        folder = f"{self.root}/_runs/{uuid.uuid4().hex}"
        self._runs[folder] = True
        try:
            yield folder
        finally:
            self._runs[folder] = False

    def publish(self, tables: dict[str, DataFrame], published_at: datetime) -> int:
        """Publish a set as the next version, counted from 1; readers see all its tables or none."""
        staged = self.sets.stage(tables)
        self._made.add(staged.batch)
        self.sets.commit(staged.batch, staged, {"published_at": published_at.isoformat()})
        return self.sets.find(staged.batch).version + 1

    def open(self, version: int | None = None) -> dict[str, DataFrame]:
        """The tables of a version, by default the current one."""
        made = self.sets.commits()[-1 if version is None else version - 1]
        return {name: self.spark.read.parquet(self._folder(name, made)) for name in made.rows}

    def _folder(self, name: str, version: Commit) -> str:
        return f"{self.root}/{name}/batch={version.batch}"

    def _lives(self) -> list[tuple[Commit, datetime, datetime | None]]:
        """Each version with the times when it was published and replaced."""
        sets = self.sets.commits()
        times = [datetime.fromisoformat(s.about["published_at"]) for s in sets]
        return list(zip(sets, times, [*times[1:], None]))

    def _exists(self, folder: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def expired(self, now: datetime, days: int = 30) -> list[int]:
        """Versions replaced at least ``days`` before ``now`` whose data is still there."""
        return [s.version + 1 for s, _, replaced in self._lives()
                if replaced and replaced <= now - timedelta(days=days)
                and any(self._exists(self._folder(name, s)) for name in s.rows)]

    def clean_up(self, now: datetime, days: int = 30) -> list[int]:
        """Remove expired versions and ended runs' tables that this publisher made; returns those versions.

        The current version always stays. A clean-up that breaks off is completed by the next.
        """
        gone = []
        for number in self.expired(now, days):
            version = self.sets.commits()[number - 1]
            if version.batch in self._made:
                for name in version.rows:
                    remove_path(self.spark, self._folder(name, version))
                gone.append(number)
        for folder in [f for f, going_on in self._runs.items() if not going_on]:
            remove_path(self.spark, folder)
            del self._runs[folder]
        return gone

    def report(self) -> DataFrame:
        """One row per version and table: when it was published and replaced, its rows, and whether it is gone."""
        rows = [(s.version + 1, name, published, replaced, count, not self._exists(self._folder(name, s)))
                for s, published, replaced in self._lives() for name, count in s.rows.items()]
        return self.spark.createDataFrame(rows, REPORT)
