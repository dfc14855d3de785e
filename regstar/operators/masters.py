"""Master tables of raw values and the silver enrichment that looks them up.

Masters hold distinct raw slot values (untrimmed, case kept) of all flattened
records, invalid ones and duplicates included, each with a generated id in
ascending binary order, NULLs last. Silver joins the cleansed stage values to
them, so a raw value that cleansing changed misses, and two raw spellings that
clean to one value both match and multiply the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.functions.times import ntz

from regstar import domain as d
from regstar.functions.keys import number_rows
from regstar.functions.records import slot
from regstar.operators.cleanse import STAGE_COLUMNS


MAKE_MODEL_SLOTS = {"make": d.SLOT_MAKE, "model": d.SLOT_MODEL}
GEOGRAPHY_SLOTS = {"state": d.SLOT_STATE, "county": d.SLOT_COUNTY, "city": d.SLOT_CITY,
                   "zip_code": d.SLOT_ZIP, "census_tract_2020": d.SLOT_TRACT}
EV_TYPE_SLOTS = {"ev_type": d.SLOT_EV_TYPE, "cafv_eligibility": d.SLOT_CAFV}
UTILITY_SLOTS = {"utility_name": d.SLOT_UTILITY}

MASTER_SPECS = {
    "master_make_model": (MAKE_MODEL_SLOTS, ["make", "model"], "make_model_id"),
    "master_geography": (GEOGRAPHY_SLOTS, ["zip_code"], "geo_id"),
    "master_ev_type": (EV_TYPE_SLOTS, ["ev_type", "cafv_eligibility"], "ev_type_id"),
    "master_utility": (UTILITY_SLOTS, ["utility_name"], "utility_id"),
}


def all_master_values(flat: DataFrame) -> DataFrame:
    """Distinct raw values of all four masters from one scan and one shuffle.

    One aggregation over grouping sets (one set per master) replaces four separate
    distinct scans of the records; ``_set`` tells which master a row belongs to.
    """
    rec = F.col("record")
    specs = list(MASTER_SPECS.values())
    columns = [c for slots, _, _ in specs for c in slots]
    values = flat.select(*[slot(rec, i).alias(c) for slots, _, _ in specs
                           for c, i in slots.items()])
    sets = [[F.col(c) for c in slots] for slots, _, _ in specs]
    return values.groupingSets(sets, *[F.col(c) for c in columns]).agg(
        F.grouping_id().alias("_set"))


def master_values(flat: DataFrame, name: str, grouped: DataFrame | None = None) -> DataFrame:
    """Distinct raw values of one master, without ids (enough to count matches)."""
    names = list(MASTER_SPECS)
    slots, required, _ = MASTER_SPECS[name]
    grouped = all_master_values(flat) if grouped is None else grouped
    all_cols = [c for n in names for c in MASTER_SPECS[n][0]]
    # grouping_id has one bit per column, set when the column is not in the set.
    gid = sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in slots)
    values = grouped.where(F.col("_set") == gid).select(*slots)
    for c in required:
        values = values.where(F.col(c).isNotNull())
    return values


def all_present(cols: list[Column]) -> Column:
    """Whether no column is NULL."""
    cond = None
    for c in cols:
        cond = c.isNotNull() if cond is None else (cond & c.isNotNull())
    return cond


# How each master is matched: (master-side key columns, stage-side key columns).
# Plain equality, so a NULL part never matches, except the tract, where NULL and ''
# are alike; make and model match case-blind.
MATCH_KEYS = {
    "master_make_model": (lambda: [F.upper("make"), F.upper("model")],
                          lambda: [F.upper("make"), F.upper("model")]),
    "master_geography": (lambda: [F.col("state"), F.col("county"), F.col("city"), F.col("zip_code"),
                                  F.coalesce(F.col("census_tract_2020"), F.lit(""))],
                         lambda: [F.col("state_code"), F.col("county"), F.col("city"),
                                  F.col("zip_code"),
                                  F.coalesce(F.col("census_tract_2020"), F.lit(""))]),
    "master_ev_type": (lambda: [F.col("ev_type"), F.col("cafv_eligibility")],
                       lambda: [F.col("ev_type_full"), F.col("cafv_eligibility")]),
    "master_utility": (lambda: [F.col("utility_name")], lambda: [F.col("electric_utility")]),
}


def match_key(cols: list[Column]) -> Column:
    """The columns as one join key, or NULL if any is NULL and nothing can match."""
    return F.when(all_present(cols), F.array(*cols))


def master_match_counts(grouped: DataFrame) -> DataFrame:
    """(master, key, matches): how many master rows each match key finds.

    Computed from the grouping-sets result in one projection and one aggregation, so
    the records are scanned once for all four masters.
    """
    names = list(MASTER_SPECS)
    all_cols = [c for n in names for c in MASTER_SPECS[n][0]]
    master, key = None, None
    for n in names:
        slots = MASTER_SPECS[n][0]
        gid = sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in slots)
        is_set = F.col("_set") == gid
        k = match_key(MATCH_KEYS[n][0]())
        master = F.when(is_set, F.lit(n)) if master is None else master.when(is_set, F.lit(n))
        key = F.when(is_set, k) if key is None else key.when(is_set, k)
    required = None
    for n in names:
        slots, req, _ = MASTER_SPECS[n]
        gid = sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in slots)
        ok = (F.col("_set") == gid) & all_present([F.col(c) for c in req])
        required = ok if required is None else (required | ok)
    keyed = grouped.where(required).select(master.alias("master"), key.alias("key"))
    return keyed.where(F.col("key").isNotNull()).groupBy("master", "key") \
        .agg(F.count(F.lit(1)).alias("matches"))


def silver_repeats(frame: DataFrame, counts: DataFrame, attributes: list[str]) -> DataFrame:
    """``frame`` (distinct stage attribute tuples) with ``repeats``: its rows in silver.

    A stage row becomes one silver row per combination of matching master rows, so
    its repeat count is the product over the masters of max(1, matches). Each tuple
    is unpivoted into one row per master, joined once to the match counts, and
    folded back.
    """
    names = list(MATCH_KEYS)
    per_master = F.array(*[F.struct(F.lit(n).alias("master"),
                                    match_key(MATCH_KEYS[n][1]()).alias("key")) for n in names])
    rows = frame.select(*attributes, F.inline(per_master))
    joined = rows.join(counts, ["master", "key"], "left")
    return joined.groupBy(*attributes).agg(
        F.product(F.coalesce(F.col("matches"), F.lit(1))).cast("bigint").alias("repeats"))


def _master(flat: DataFrame, name: str, now, grouped: DataFrame | None) -> DataFrame:
    slots, _, key = MASTER_SPECS[name]
    names = list(slots)
    numbered = number_rows(master_values(flat, name, grouped), names, key)
    return numbered.select(key, *names, ntz(now).alias("created_at"))


def master_make_model(flat: DataFrame, now, grouped: DataFrame | None = None) -> DataFrame:
    """Distinct raw (make, model) pairs, both non-NULL."""
    return _master(flat, "master_make_model", now, grouped)


def master_geography(flat: DataFrame, now, grouped: DataFrame | None = None) -> DataFrame:
    """Distinct raw (state, county, city, ZIP, tract) with a non-NULL ZIP."""
    return _master(flat, "master_geography", now, grouped)


def master_ev_type(flat: DataFrame, now, grouped: DataFrame | None = None) -> DataFrame:
    """Distinct raw (EV type, eligibility) pairs, both non-NULL."""
    return _master(flat, "master_ev_type", now, grouped)


def master_utility(flat: DataFrame, now, grouped: DataFrame | None = None) -> DataFrame:
    """Distinct non-NULL raw utility strings ('None' and '' included)."""
    return _master(flat, "master_utility", now, grouped)


def master_table_counts(masters: dict[str, DataFrame]) -> DataFrame:
    """Row count of each master, stacked as (table_name, row_count)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in masters.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_id(master: DataFrame, key: str) -> DataFrame:
    if key in master.columns:
        return master
    return master.withColumn(key, F.lit(None).cast("bigint"))


def enrich_with_masters(frame: DataFrame, make_model: DataFrame, geography: DataFrame,
                        ev_type: DataFrame, utility: DataFrame) -> DataFrame:
    """``frame`` (stage columns or a subset of them) with the four master ids.

    Make and model match case-blind; state, county, city and ZIP by plain equality
    (NULL never matches); the tract with NULL and '' alike; type and eligibility and
    the utility name by plain equality. A miss gives NULL; several matches repeat
    the row. Masters without their id column give NULL ids.
    """
    make_model, geography, ev_type, utility = (
        _with_id(make_model, "make_model_id"), _with_id(geography, "geo_id"),
        _with_id(ev_type, "ev_type_id"), _with_id(utility, "utility_id"))
    cols = frame.columns
    s = frame.alias("s")
    mm = make_model.select(F.upper("make").alias("_mk"), F.upper("model").alias("_md"),
                           "make_model_id")
    geo = geography.select(F.col("state").alias("_st"), F.col("county").alias("_co"),
                           F.col("city").alias("_ci"), F.col("zip_code").alias("_zp"),
                           F.coalesce(F.col("census_tract_2020"), F.lit("")).alias("_tr"),
                           "geo_id")
    et = ev_type.select(F.col("ev_type").alias("_et"), F.col("cafv_eligibility").alias("_cf"),
                        "ev_type_id")
    ut = utility.select(F.col("utility_name").alias("_un"), "utility_id")
    out = (s.join(mm, (F.upper(F.col("s.make")) == F.col("_mk"))
                  & (F.upper(F.col("s.model")) == F.col("_md")), "left")
            .join(geo, (F.col("s.state_code") == F.col("_st")) & (F.col("s.county") == F.col("_co"))
                  & (F.col("s.city") == F.col("_ci")) & (F.col("s.zip_code") == F.col("_zp"))
                  & (F.coalesce(F.col("s.census_tract_2020"), F.lit("")) == F.col("_tr")), "left")
            .join(et, (F.col("s.ev_type_full") == F.col("_et"))
                  & (F.col("s.cafv_eligibility") == F.col("_cf")), "left")
            .join(ut, F.col("s.electric_utility") == F.col("_un"), "left"))
    return out.select(*[F.col(f"s.{c}") for c in cols],
                      "make_model_id", "geo_id", "ev_type_id", "utility_id")


def silver_registrations(stage: DataFrame, make_model: DataFrame, geography: DataFrame,
                         ev_type: DataFrame, utility: DataFrame, now) -> DataFrame:
    """Stage rows with the four master ids and the load time (the silver table)."""
    enriched = enrich_with_masters(stage.select(*STAGE_COLUMNS), make_model, geography,
                                   ev_type, utility)
    return enriched.select(*STAGE_COLUMNS, "make_model_id", "geo_id", "ev_type_id", "utility_id",
                           ntz(now).alias("dbt_loaded_at"))
