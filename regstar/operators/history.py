"""Registration histories: every version of a vehicle's attributes with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstar.operators.cleanse import field_columns, is_valid, used_slots, with_raw_id

#: The attributes whose change starts a new version.
VERSIONED = ["vin_partial", "make", "model", "model_year", "ev_type_full", "cafv_eligibility",
             "electric_range_miles", "base_msrp_usd", "county", "city", "state_code", "zip_code",
             "legislative_district", "electric_utility", "census_tract_2020"]


def vehicle_history(flat: DataFrame) -> DataFrame:
    """One row per version of each vehicle, from the valid flattened records.

    A vehicle has one record per load time: the one with the lowest position, then the
    smallest file name. A record that differs from the one before it in any attribute
    starts a version, also when it returns to earlier values; NULL equals NULL.

    The first window lets Spark cut the copies of a load time before the shuffle, so a
    vehicle id held by very many records brings one row per load time to the second.
    """
    valid = with_raw_id(flat.where(is_valid(F.col("record")))).withColumn("record", used_slots(F.col("record")))
    copies = Window.partitionBy("raw_id", "load_timestamp").orderBy("record_index", "file_name")
    counted = valid.withColumn("_rn", F.row_number().over(copies)).where(F.col("_rn") == 1)
    fields = field_columns(F.col("record"))
    states = counted.select(F.col("raw_id").alias("dol_vehicle_id"), "load_timestamp",
                            F.struct(*[fields[c].alias(c) for c in VERSIONED]).alias("_state"))
    loads = Window.partitionBy("dol_vehicle_id").orderBy("load_timestamp")
    starts = (states.withColumn("_before", F.lag("_state").over(loads))
                    .where(~F.col("_state").eqNullSafe(F.col("_before"))))
    until = F.lead("load_timestamp").over(loads)
    return starts.select(
        "dol_vehicle_id", F.row_number().over(loads).cast("bigint").alias("version"),
        F.col("load_timestamp").alias("valid_from"), until.alias("valid_to"),
        until.isNull().alias("is_current"), "_state.*")
