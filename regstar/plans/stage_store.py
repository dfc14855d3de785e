"""A stored stage table kept current arrival by arrival.

The record that counts for a vehicle id is the minimum of (record_index,
load_timestamp, file_name) over its records, so the minimum over all documents is the
minimum over each arrival's own. An arrival therefore only adds its own winning
records and never rewrites what is stored; readers take the best record of each id.
Every ``MERGE_EVERY`` arrivals the winners are merged, which bounds what a reader reads.

Layout under the store's folder:

- ``v<N>/winners``: winning records of arrival N, or of all arrivals up to N if merged;
- ``v<N>/rejected``: quarantine rows of arrival N (rejections are per record, so they add up);
- ``versions``: a log of committed versions and the first one whose winners are needed.

A version's tables are complete before its log row is appended, so a reader or a
restart never sees a half-applied arrival, and a retry writes the version anew.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from regstar.functions.times import ntz, run_time
from regstar.operators.cleanse import dedup_winners, rejected_records, stage_from_winners

MERGE_EVERY = 16


class StageStore:
    def __init__(self, spark: SparkSession, folder: str, merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.merge_every = spark, folder.rstrip("/"), merge_every

    def _last(self) -> Row | None:
        """The newest committed version, with the first one whose winners it needs."""
        try:
            return self.spark.read.parquet(f"{self.root}/versions").orderBy(F.col("version").desc()).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _read(self, name: str, first: int, last: int) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/v{k}/{name}" for k in range(first, last + 1)])

    def _committed(self) -> Row:
        last = self._last()
        if last is None:
            raise ValueError("the store holds no arrival yet")
        return last

    def stage(self) -> DataFrame:
        """The stage table after the last committed arrival, each row with its arrival's time."""
        last = self._committed()
        winners = dedup_winners(self._read("winners", last["first"], last["version"]))
        return stage_from_winners(winners, F.col("applied_at"))

    def rejected(self) -> DataFrame:
        """Quarantine rows of all committed arrivals."""
        return self._read("rejected", 0, self._committed()["version"])

    def apply(self, new_flat: DataFrame, now=None) -> int:
        """Add one arrival's flattened records; returns the new version number."""
        now = now or run_time()
        last = self._last()
        version, first = (last["version"] + 1, last["first"]) if last else (0, 0)
        rejected_records(new_flat, now).write.mode("overwrite").parquet(f"{self.root}/v{version}/rejected")
        winners = dedup_winners(new_flat).withColumn("applied_at", ntz(now))
        if version - first >= self.merge_every:
            winners = dedup_winners(winners.unionByName(self._read("winners", first, version - 1)))
            first = version
        winners.write.mode("overwrite").parquet(f"{self.root}/v{version}/winners")
        self.spark.range(1).select(F.lit(version).cast("bigint").alias("version"),
                                   F.lit(first).cast("bigint").alias("first"), ntz(now).alias("applied_at")) \
            .write.mode("append").parquet(f"{self.root}/versions")
        return version
