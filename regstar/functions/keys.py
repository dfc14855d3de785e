"""Generated surrogate keys numbered in a total order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "__key_range"
_COUNT = "__key_count"
_OFFSET = "__key_offset"
#: Rows drawn for each range to find its boundaries.
_DRAWN = 20


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Ascending binary order with NULLs after all values, column by column."""
    return [F.col(c).asc_nulls_last() for c in columns]


def _place(values: Sequence[Column]) -> Column:
    """A struct that sorts like the columns in ascending order with NULLs last."""
    return F.struct(*[x for i, v in enumerate(values)
                      for x in (v.isNull().alias(f"n{i}"), v.alias(f"v{i}"))])


def _boundaries(df: DataFrame, columns: Sequence[str], ranges: int) -> list[Column]:
    """Up to ``ranges`` - 1 literal places that cut the rows into ranges of similar size."""
    drawn = (df.select(*columns).orderBy(F.xxhash64(*columns)).limit(_DRAWN * ranges).collect())
    drawn.sort(key=lambda row: [(v is None, v) for v in row])
    types = [df.schema[c].dataType for c in columns]
    cuts = dict.fromkeys(tuple(drawn[len(drawn) * k // ranges]) for k in range(1, ranges)) if drawn else {}
    return [_place([F.lit(v).cast(t) for v, t in zip(cut, types)]) for cut in cuts]


def number_rows(df: DataFrame, columns: Sequence[str], key: str, partitions: int | None = None) -> DataFrame:
    """Add ``key`` = 1..n in ascending order of ``columns`` (NULLs last), which must identify a row.

    The rows are cut into ranges at boundaries drawn from a small sample first. A row's
    range then depends on its values alone, so the count of the ranges before it (at most
    one row per range, broadcast back) and its position inside its range agree however
    Spark runs the two branches. No task sees more than its range.
    """
    # Two waves of the cluster's cores bound the ranges when shuffles are set very wide.
    n = partitions or min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                          2 * df.sparkSession.sparkContext.defaultParallelism)
    cuts = _boundaries(df, columns, n)
    place = _place([F.col(c) for c in columns])
    passed = F.size(F.filter(F.array(*cuts), lambda cut: cut <= place)) if cuts else F.lit(0)
    tagged = df.withColumn(_RANGE, passed)
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias(_COUNT))
                     .select(_RANGE, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET)))
    within = F.row_number().over(Window.partitionBy(_RANGE).orderBy(*ascending_nulls_last(columns)))
    return (tagged.withColumn(key, within).join(F.broadcast(offsets), _RANGE)
                  .withColumn(key, (F.col(_OFFSET) + F.col(key)).cast("bigint"))
                  .select(*df.columns, key))
