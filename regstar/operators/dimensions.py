"""Dimensions of the registration star schema.

Each dimension is the distinct set of its natural key in silver, numbered from 1
in ascending binary order with NULLs last. Distinct values of silver equal those
of stage (silver only repeats stage rows), so callers may pass either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstar.functions.times import ntz

from regstar import domain as d
from regstar.functions.keys import number_rows

VEHICLE_KEY = ["make", "model", "ev_type_full", "cafv_eligibility"]
GEO_KEY = ["state_code", "county", "city", "zip_code", "census_tract_2020"]


def ev_type_short(ev_type_full):
    return F.when(F.col(ev_type_full).startswith(d.BEV_PREFIX), F.lit("BEV")).otherwise(F.lit("PHEV"))


def make_tier(make):
    return (F.when(F.col(make) == d.TESLA_MAKE, F.lit("Tesla"))
             .when(F.col(make).isin(*d.STARTUP_MAKES), F.lit("EV Startup"))
             .otherwise(F.lit("Legacy OEM")))


def region_group(state_code, county):
    st, co = F.col(state_code), F.col(county)
    return (F.when(st.isNotNull() & (st != d.HOME_STATE), F.lit(d.REGION_OUT_OF_STATE))
             .when(co.isin(*d.METRO_COUNTIES), F.lit(d.REGION_METRO))
             .when(co.isin(*d.EASTERN_COUNTIES), F.lit(d.REGION_EASTERN))
             .otherwise(F.lit(d.REGION_OTHER)))


def vehicle_labels() -> dict:
    """Columns derived from a vehicle's natural key."""
    short = ev_type_short("ev_type_full")
    return {"ev_type_short": short, "is_tesla": F.coalesce(F.col("make") == d.TESLA_MAKE, F.lit(False)),
            "is_bev": short == "BEV", "make_tier": make_tier("make")}


def dim_vehicle(silver: DataFrame) -> DataFrame:
    """Distinct (make, model, type, eligibility) with short type, Tesla flag and maker tier."""
    distinct = silver.select(*VEHICLE_KEY).distinct()
    numbered = number_rows(distinct, VEHICLE_KEY, "vehicle_key")
    return numbered.withColumns(vehicle_labels()).select(
        "vehicle_key", "make", "model", "ev_type_full", "ev_type_short", "cafv_eligibility", "is_tesla",
        "is_bev", "make_tier")


def places(silver: DataFrame) -> DataFrame:
    """Distinct five-part locations with a ZIP, and their region group."""
    distinct = silver.where(F.col("zip_code").isNotNull()).select(*GEO_KEY).distinct()
    return distinct.withColumn("region_group", region_group("state_code", "county"))


def dim_geography(silver: DataFrame) -> DataFrame:
    """The ``places`` with their keys."""
    return number_rows(places(silver), GEO_KEY, "geo_key").select("geo_key", *GEO_KEY, "region_group")


def dim_utility(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL cleaned utility names keyed in name order."""
    distinct = (silver.where(F.col("electric_utility").isNotNull())
                      .select(F.col("electric_utility").alias("utility_name")).distinct())
    numbered = number_rows(distinct, ["utility_name"], "utility_key")
    return numbered.select("utility_key", "utility_name")


def dim_date(spark, now, first: int = d.FIRST_MODEL_YEAR, last: int = d.LAST_MODEL_YEAR) -> DataFrame:
    """One row per model year from ``first`` to ``last``, keyed by the year.

    decade = floor((year - 1) / 10) * 10 followed by 's', so 2020 is in the 2010s.
    """
    year = F.col("id")
    era = (F.when(year >= 2020, F.lit("2020+"))
            .when(year >= 2015, F.lit("2015-2019"))
            .when(year >= 2010, F.lit("2010-2014"))
            .otherwise(F.lit("Pre-2010")))
    return spark.range(first, last + 1, numPartitions=1).select(
        year.alias("date_key"), year.alias("model_year"),
        F.concat(F.floor((year - 1) / 10).cast("bigint") * 10, F.lit("s")).alias("decade"),
        era.alias("era"),
        (year == F.year(ntz(now))).alias("is_current_year"))
