"""Ranks within groups of any size, without a window over a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hash ranges that each group is cut into; a window sees one range of one group.
RANGES = 1024


def shuffled_ranks(df: DataFrame, group: str, key: str, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Add ``rank`` (0, 1, ... in each group, in a seeded random order) and the group's ``total``.

    Rows are ordered by a hash of the key. The hash's range says which of ``RANGES``
    parts of its group a row is in; counts per part give each part's first rank. So a
    group that holds a third of all rows is ranked by many tasks. Null is a group of its
    own. The second frame has one row per group: (group, total).
    """
    drawn = df.withColumn("__draw", F.xxhash64(F.lit(seed), F.col(key)))
    drawn = drawn.withColumn("__range", F.shiftrightunsigned("__draw", 64 - RANGES.bit_length() + 1).cast("int"))
    counts = drawn.groupBy(group, "__range").agg(F.count("*").alias("__count"))
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(F.col(group).alias("__group"), F.col("__range").alias("__part"),
                           F.coalesce(F.sum("__count").over(before), F.lit(0)).alias("__first"),
                           F.sum("__count").over(Window.partitionBy(group)).alias("total"))
    within = F.row_number().over(Window.partitionBy(group, "__range").orderBy("__draw", key))
    joined = drawn.join(firsts, drawn[group].eqNullSafe(firsts["__group"]) & (drawn["__range"] == firsts["__part"]))
    ranked = (joined.withColumn("rank", F.col("__first") + within - 1)
                    .drop("__draw", "__range", "__group", "__part", "__first"))
    return ranked, counts.groupBy(group).agg(F.sum("__count").alias("total"))
