"""The registration fact: one row per silver row with its four dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstar.functions.times import ntz
from regstar.operators.dimensions import VEHICLE_KEY, region_group, vehicle_labels
from regstar.operators.marts import MEASURES, summary_measures
from regstar.operators.masters import MATCH_KEYS, all_present, match_key, silver_repeats

FACT_COLUMNS = [
    "dol_vehicle_id", "vin_partial", "date_key", "vehicle_key", "geo_key", "utility_key",
    "electric_range_miles", "is_range_unknown", "base_msrp_usd", "is_msrp_unknown",
    "is_wa_record", "vehicle_latitude", "vehicle_longitude", "legislative_district",
    "bronze_row_hash", "source_file", "silver_load_ts", "gold_loaded_at",
]


# Stage attributes that decide both the silver row repetition and the dimension keys.
LOOKUP_ATTRIBUTES = ["make", "model", "ev_type_full", "cafv_eligibility", "state_code", "county",
                     "city", "zip_code", "census_tract_2020", "electric_utility"]


def with_dimension_keys(frame: DataFrame, vehicle: DataFrame, geography: DataFrame,
                        utility: DataFrame) -> DataFrame:
    """``frame`` with vehicle, geography and utility keys found by natural key.

    NULL parts never match (plain equality), except the census tract, which matches
    with NULL and '' treated alike. Several matches repeat the row; a miss gives NULL.
    """
    cols = frame.columns
    s = frame.alias("s")
    v = vehicle.select(F.col("make").alias("_mk"), F.col("model").alias("_md"),
                       F.col("ev_type_full").alias("_et"), F.col("cafv_eligibility").alias("_cf"),
                       "vehicle_key")
    g = geography.select(F.col("state_code").alias("_st"), F.col("county").alias("_co"),
                         F.col("city").alias("_ci"), F.col("zip_code").alias("_zp"),
                         F.coalesce(F.col("census_tract_2020"), F.lit("")).alias("_tr"),
                         "geo_key")
    u = utility.select(F.col("utility_name").alias("_un"), "utility_key")
    joined = (s.join(v, (F.col("s.make") == F.col("_mk")) & (F.col("s.model") == F.col("_md"))
                     & (F.col("s.ev_type_full") == F.col("_et"))
                     & (F.col("s.cafv_eligibility") == F.col("_cf")), "left")
               .join(g, (F.col("s.state_code") == F.col("_st")) & (F.col("s.county") == F.col("_co"))
                     & (F.col("s.city") == F.col("_ci")) & (F.col("s.zip_code") == F.col("_zp"))
                     & (F.coalesce(F.col("s.census_tract_2020"), F.lit("")) == F.col("_tr")), "left")
               .join(u, F.col("s.electric_utility") == F.col("_un"), "left"))
    return joined.select(*[F.col(f"s.{c}") for c in cols], "vehicle_key", "geo_key", "utility_key")


def _fact_columns(rows: DataFrame, now) -> DataFrame:
    cols = {"date_key": F.col("model_year"), "gold_loaded_at": ntz(now)}
    return rows.select(*[cols.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS])


def fact_registrations(silver: DataFrame, vehicle: DataFrame, geography: DataFrame,
                       utility: DataFrame, now) -> DataFrame:
    """One fact row per silver row with its dimension keys; date_key is the model year.

    Silver's master ids are ignored.
    """
    return _fact_columns(with_dimension_keys(silver, vehicle, geography, utility), now)


def key_lookup(stage: DataFrame, master_counts: DataFrame, vehicle: DataFrame,
               geography: DataFrame, utility: DataFrame) -> DataFrame:
    """Per distinct attribute tuple of the stage: one row per fact row it becomes.

    Which silver rows a stage row becomes, and which keys they get, depend only on
    the row's categorical attributes, so the (far fewer) distinct tuples get their
    silver repeat count from the master match counts
    (``masters.master_match_counts``), are repeated that often, and are given their
    dimension keys.
    """
    tuples = stage.select(*LOOKUP_ATTRIBUTES).distinct()
    repeated = silver_repeats(tuples, master_counts, LOOKUP_ATTRIBUTES)
    expanded = repeated.select(*LOOKUP_ATTRIBUTES,
                               F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
                               .alias("_copy")).drop("_copy")
    lookup = with_dimension_keys(expanded, vehicle, geography, utility)
    return lookup.select(*[F.col(c).alias(f"_l_{c}") for c in LOOKUP_ATTRIBUTES],
                         "vehicle_key", "geo_key", "utility_key")


def _join_lookup(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    cond = None
    for c in LOOKUP_ATTRIBUTES:
        eq = rows[c].eqNullSafe(lookup[f"_l_{c}"])
        cond = eq if cond is None else cond & eq
    return rows.join(lookup, cond, "inner")


def fact_from_lookup(stage: DataFrame, lookup: DataFrame, now) -> DataFrame:
    """Fact rows: every stage row joined to its tuple's lookup rows."""
    return _fact_columns(_join_lookup(stage, lookup), now)


def stage_profile(stage: DataFrame) -> DataFrame:
    """Stage rows reduced to mergeable measures per attribute tuple, model year and flag."""
    return stage.groupBy(*LOOKUP_ATTRIBUTES, "model_year", "is_wa_record").agg(*summary_measures(
        F.lit(1), F.col("dol_vehicle_id"), F.col("electric_range_miles"), F.col("base_msrp_usd"),
        F.col("is_range_unknown"), F.col("is_msrp_unknown")))


def star_from_stage(stage: DataFrame, master_counts: DataFrame) -> DataFrame:
    """The star frame of the fact (as ``marts.star_counts``), without building fact or keys.

    A stage row becomes as many fact rows as master rows match it in silver, times the
    places of the geography dimension that match it: two where a location occurs both
    with a NULL and with an empty tract. Its measures are multiplied by that number.
    Its attributes are those of the dimension rows it would find, or NULL where a part
    of the natural key is NULL and nothing matches.
    """
    return star_from_profile(stage_profile(stage), stage, master_counts)


def star_from_profile(profile: DataFrame, places: DataFrame, master_counts: DataFrame) -> DataFrame:
    """``star_from_stage`` from the stage's profile and any frame that holds all its locations."""
    place = MATCH_KEYS["master_geography"][1]
    twice = (places.where(F.coalesce("census_tract_2020", F.lit("")) == "")
                  .groupBy(match_key(place()).alias("key"))
                  .agg(F.count_distinct(F.col("census_tract_2020").isNull()).alias("matches"))
                  .select(F.lit("dim_geography").alias("master"), "key", "matches"))
    # Utilities and types are matched by their whole value, so they never match twice.
    keys = {"master_make_model": MATCH_KEYS["master_make_model"][1], "master_geography": place,
            "dim_geography": place}
    several = master_counts.unionByName(twice).where((F.col("matches") > 1) & F.col("master").isin(*keys))
    asked = F.array(*[F.struct(F.lit(n).alias("master"), match_key(k()).alias("key")) for n, k in keys.items()])
    groups = [c for c in profile.columns if c not in MEASURES]
    counted = (profile.select("*", F.inline(asked)).join(several, ["master", "key"], "left").groupBy(*groups)
                      .agg(F.product(F.coalesce("matches", F.lit(1))).cast("bigint").alias("_times"),
                           *[F.any_value(m).alias(m) for m in MEASURES]))
    vehicle = all_present([F.col(c) for c in VEHICLE_KEY])
    located = all_present([F.col(c) for c in ("state_code", "county", "city", "zip_code")])
    attributes = {"make": F.col("make"), "model": F.col("model"), "ev_type_full": F.col("ev_type_full"),
                  "cafv_eligibility": F.col("cafv_eligibility"), **vehicle_labels()}
    return counted.select(
        F.col("model_year").alias("date_key"), "is_wa_record",
        *[F.when(vehicle, a).alias(n) for n, a in attributes.items()],
        *[F.when(located, F.col(c)).alias(c) for c in ("state_code", "county")],
        F.when(located, region_group("state_code", "county")).alias("region_group"),
        *[(F.col(m) * F.col("_times")).alias(m) for m in MEASURES])
