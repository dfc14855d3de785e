"""The five marts kept current as documents arrive, as a log of the rows that changed.

A mart depends on how many stage rows have which attributes, so an arrival is a set of
signed counts: the record that now counts for a vehicle adds one, and the record it replaces
takes one away. The counts are small whatever the number of vehicles, and the marts follow
from them. An arrival reads the earlier winners of its own vehicles only, and writes only the
mart rows that differ.

New spellings of master values can repeat the fact rows of older vehicles, so the distinct
master values are kept too. Tables (``SharedTables``): ``moved`` (records that became or
stopped being a vehicle's winner), ``counts`` (signed), ``values`` (of the masters) and
``changes`` (mart rows). An arrival is one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstar.functions.text import row_text
from regstar.functions.times import run_time
from regstar.operators import marts
from regstar.operators.cleanse import DEDUP_ORDER, dedup_winners, stage_from_winners
from regstar.operators.fact import LOOKUP_ATTRIBUTES, star_from_profile
from regstar.operators.masters import all_master_values, master_match_counts
from regstar.plans.batch import MART_NAMES
from regstar.plans.shared_tables import SharedTables, Staged

PROFILE = [*LOOKUP_ATTRIBUTES, "model_year", "is_wa_record"]


def differences(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """(mart_name, change, mart_row) that turn one multiset of mart rows into the other."""
    both = after.withColumn("_times", F.lit(1))
    if before is not None:
        both = both.unionByName(before.withColumn("_times", F.lit(-1)))
    net = both.groupBy("mart_name", "mart_row").agg(F.sum("_times").alias("_net")).where("_net != 0")
    change = F.when(F.col("_net") > 0, "INSERT").otherwise("DELETE")
    return net.select("mart_name", change.alias("change"), "mart_row",
                      F.explode(F.array_repeat(F.lit(0), F.abs("_net").cast("int"))).alias("_copy")).drop("_copy")


class MartStore:
    """Marts under one folder. One process at a time may apply arrivals; any number may read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = SharedTables(spark, folder)

    def _moved(self, flat: DataFrame) -> DataFrame:
        """The arrival's records that become a vehicle's winner (sign 1), and those they replace (-1)."""
        both = dedup_winners(flat).withColumn("sign", F.lit(1))
        known = self.tables.read("moved")
        if known is not None:
            its = known.where("sign = 1").join(both.select("raw_id"), "raw_id", "left_semi")
            both = both.unionByName(dedup_winners(its.select(*flat.columns)).withColumn("sign", F.lit(-1)))
        of_vehicle = Window.partitionBy("raw_id").orderBy(*DEDUP_ORDER, "sign")
        return both.withColumn("_best", F.first("sign").over(of_vehicle)).where("_best = 1").drop("_best")

    def _counts(self, moved: DataFrame) -> DataFrame:
        """Signed numbers of stage rows per attribute combination."""
        signed = [stage_from_winners(moved.where(F.col("sign") == s), run_time()).withColumn("n", F.lit(s))
                  for s in (1, -1)]
        return _summed(signed[0].unionByName(signed[1]))

    def _marts(self, staged: Staged) -> DataFrame:
        """All rows of the marts that follow from the counts."""
        counts = _summed(self.tables.read("counts", staged))
        others = {m: F.lit(None).cast("double") for m in marts.MEASURES if m != "n"}
        values = self.tables.read("values", staged).drop("batch", "before")
        star = star_from_profile(counts.withColumns(others), counts, master_match_counts(values))
        found = None
        for name in MART_NAMES:
            mart = getattr(marts, name)(star)
            rows = mart.select(F.lit(name).alias("mart_name"), row_text(mart).alias("mart_row"))
            found = rows if found is None else found.unionByName(rows)
        return found

    def apply(self, key: str, flat: DataFrame) -> bool:
        """Add an arrival's flattened records; False if that was done before under this key."""
        if self.tables.find(key):
            return False
        staged = self.tables.stage({"moved": self._moved(flat)})
        values, known = all_master_values(flat), self.tables.read("values")
        if known is not None:
            values = values.subtract(known.select(*values.columns))
        staged = self.tables.stage({"counts": self._counts(self.tables.staged("moved", staged)), "values": values}, staged)
        staged = self.tables.stage({"changes": differences(self.rows(), self._marts(staged))}, staged)
        return self.tables.commit(key, staged, after=len(self.tables.commits()))

    def changes(self) -> DataFrame:
        """The log: arrival (from 1), mart_name, change and mart_row."""
        arrivals = [(c.batch, n) for n, c in enumerate(self.tables.commits(), 1)]
        numbers = self.tables.spark.createDataFrame(arrivals, "batch string, arrival bigint")
        return self.tables.read("changes").join(F.broadcast(numbers), "batch").select(
            "arrival", "mart_name", "change", "mart_row")

    def rows(self) -> DataFrame | None:
        """The marts as they are now: every (mart_name, mart_row), repeated rows included."""
        log = self.tables.read("changes")
        if log is None:
            return None
        times = F.sum(F.when(F.col("change") == "INSERT", 1).otherwise(-1))
        held = log.groupBy("mart_name", "mart_row").agg(times.cast("int").alias("_times")).where("_times > 0")
        return held.select("mart_name", "mart_row",
                           F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_copy")).drop("_copy")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PROFILE).agg(F.sum("n").cast("bigint").alias("n")).where("n != 0")
