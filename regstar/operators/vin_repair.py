"""Corrections of fields on which vehicles with the same VIN prefix should agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["make", "model", "model_year", "ev_type_full"]
#: Texts that stand for a missing value, beside NULL.
MISSING = ["", "UNKNOWN"]


def _present(value: Column) -> Column:
    """The value as text; NULL if it is missing."""
    text = value.cast("string")
    return F.when(~text.isin(MISSING), text)


def usual_values(stage: DataFrame) -> DataFrame:
    """(vin_partial, usual): by field, the value that more than half of a prefix's vehicles hold, and their number.

    Vehicles without the field aren't counted. Counts are combined before each shuffle,
    so a prefix that many vehicles share is no burden.
    """
    vin = F.col("vin_partial")
    values = F.array(*[F.struct(F.lit(f).alias("field"), _present(F.col(f)).alias("value")) for f in FIELDS])
    held = stage.where(vin != "").select(vin, F.inline(values)).where("value is not null")
    counts = held.groupBy("vin_partial", "field", "value").agg(F.count(F.lit(1)).alias("vehicles"))
    most = F.max(F.struct("vehicles", "value"))
    usual = counts.groupBy("vin_partial", "field").agg(most.alias("most"), F.sum("vehicles").alias("all")) \
        .where(2 * F.col("most.vehicles") > F.col("all"))
    return usual.groupBy("vin_partial").agg(F.map_from_entries(F.collect_list(F.struct("field", "most"))).alias("usual"))


def _with_usual(stage: DataFrame, usual: DataFrame) -> DataFrame:
    its = usual.withColumnRenamed("vin_partial", "_vin")
    return stage.join(its, F.col("vin_partial") == F.col("_vin"), "left").drop("_vin")


def _corrected(field: str) -> Column:
    """The usual value where the field is missing or differs from it; else NULL."""
    usual = F.col("usual")[field]["value"]
    return F.when(~F.coalesce(_present(F.col(field)) == usual, F.lit(False)), usual)


def vin_corrections(stage: DataFrame, usual: DataFrame) -> DataFrame:
    """One row per field to correct: dol_vehicle_id, field, old_value, new_value, agreeing_vehicles."""
    found = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("old_value"),
                               _corrected(f).alias("new_value"), F.col("usual")[f]["vehicles"].alias("agreeing_vehicles"))
                      for f in FIELDS])
    return _with_usual(stage, usual).where("usual is not null").select(
        "dol_vehicle_id", F.inline(found)).where("new_value is not null")


def repaired_stage(stage: DataFrame, usual: DataFrame) -> DataFrame:
    """The stage table with all corrections applied."""
    rows = _with_usual(stage, usual)
    fixed = {f: F.coalesce(_corrected(f).cast(stage.schema[f].dataType), F.col(f)) for f in FIELDS}
    return rows.withColumns({f"_{f}": c for f, c in fixed.items()}).select(
        *[F.col(f"_{c}").alias(c) if c in FIELDS else F.col(c) for c in stage.columns])
