"""Shards that each hold the whole mixture, by proportional stratified interleaving.

The rows of every source are shuffled with a seed and ranked. A row's fractional rank
(rank + 1/2) / (rows of the source) spreads each source evenly from 0 to 1, so any cut of
the order by fractional rank holds every source in its share. Cutting that order into equal
runs gives shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstar.llm.ranking import RANGES, shuffled_ranks


def stratified_shards(df: DataFrame, shards: int = 24, group: str = "source", key: str = "doc_id",
                      seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    The order is numbered in ``RANGES`` stretches of the fractional rank. How many rows
    lie before a stretch follows from the sources' totals alone, so no pass over the data
    and no single task is needed for it. Rows without a source form a source of their own;
    fewer rows than shards leave some shards empty. Repeated rows get a slot each.
    Columns named rank, total, shard or slot are replaced.
    """
    rows, totals = shuffled_ranks(df.drop("rank", "total", "shard", "slot"), group, key, seed)
    rows = rows.withColumn("__stretch", F.expr(f"((2 * rank + 1) * {RANGES}) div (2 * total)").cast("int"))
    stretches = (totals.select("total", F.explode(F.sequence(F.lit(0), F.lit(RANGES - 1))).alias("__at"))
                       .groupBy("__at").agg(
                           F.sum(F.expr(f"(2 * total * __at + {RANGES - 1}) div {2 * RANGES}")).alias("__before"),
                           F.sum("total").alias("__all")))
    order = Window.partitionBy("__stretch").orderBy((F.col("rank") + 0.5) / F.col("total"), group, "rank")
    placed = (rows.join(stretches, rows["__stretch"] == stretches["__at"])
                  .withColumn("__position", F.col("__before") + F.row_number().over(order) - 1)
                  .withColumn("shard", F.expr(f"(__position * {shards}) div __all").cast("int")))
    return (placed.withColumn("slot", F.expr(f"__position - (shard * __all + {shards - 1}) div {shards}"))
                  .drop("rank", "total", "__stretch", "__at", "__before", "__all", "__position"))
