"""Estimates of the electric range of vehicles whose range was never researched."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What makes vehicles comparable, closest first.
COMPARABLE_BY = [["ev_type_full", "make", "model", "model_year"], ["ev_type_full", "make", "model"],
                 ["ev_type_full", "make"], ["ev_type_full"]]
#: Miles given when no vehicle at all has a known range.
NO_RANGE_KNOWN = 100.0


def is_held_out(vehicle_id: str = "dol_vehicle_id"):
    """An eighth of the vehicles, drawn by a hash of their id, to measure the estimates on."""
    return F.md5(vehicle_id).substr(1, 1).isin("0", "1")


def estimate_unknown_range(stage: DataFrame) -> DataFrame:
    """Estimated miles for each stage row without a known range, and for each held-out row.

    The estimate is the mean known range of the closest comparable vehicles: same type,
    make, model and year, else without the year, and so on up to all vehicles. Held-out
    rows teach nothing. All levels come from one aggregation of the learning rows.
    """
    finest = COMPARABLE_BY[0]
    known = F.coalesce(F.col("electric_range_miles") > 0, F.lit(False))
    rows = stage.select("dol_vehicle_id", "electric_range_miles", *finest, known.alias("_known"),
                        (known & F.coalesce(is_held_out(), F.lit(False))).alias("held_out"))
    levels = [*COMPARABLE_BY, []]
    learned = (rows.where(F.col("_known") & ~F.col("held_out"))
                   .select(F.col("electric_range_miles").alias("_miles"), F.explode(F.array(*[
                       F.struct(F.lit(i).alias("level"), _values(keys).alias("values"))
                       for i, keys in enumerate(levels)])).alias("_like"))
                   .groupBy("_like").agg(F.avg("_miles").alias("_mean")))
    asked = rows.where(~F.col("_known") | F.col("held_out"))
    # Each different vehicle is looked up once at every level; the closest level wins.
    kinds = asked.select(*finest).distinct()
    looked_up = kinds.select("*", F.explode(F.array(*[
        F.struct(F.lit(i).alias("level"), _values(keys).alias("values"))
        for i, keys in enumerate(levels)])).alias("_like")).join(learned, "_like")
    closest = looked_up.groupBy(*[F.col(c).alias(f"_{c}") for c in finest]).agg(
        F.min_by("_mean", "_like.level").alias("_estimate"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in finest])
    return asked.join(closest, same, "left").select(
        "dol_vehicle_id", "held_out", F.when(F.col("held_out"), F.col("electric_range_miles")).alias("actual_range"),
        F.coalesce("_estimate", F.lit(NO_RANGE_KNOWN)).alias("estimated_range"))


def _values(keys: list[str]):
    """The key values as one array of texts, NULLs included."""
    return F.array(*[F.col(k).cast("string") for k in keys]).cast("array<string>")
