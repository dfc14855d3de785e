"""Gold marts: pre-aggregated registration counts with shares, ranks and growth.

Every mart groups a star frame: mergeable measures of fact rows with the attributes
of their vehicle and place. It comes either from a stored fact (``star_counts``) or
straight from the stage (``fact.star_from_stage``), which needs no surrogate keys.
Windows then run over the aggregated mart rows, never over the fact. Fact rows
without a dimension row have NULL attributes, which group as one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstar.functions.numbers import pct


SUMMARY_KEYS = ["date_key", "vehicle_key", "geo_key", "is_wa_record"]
#: Mergeable measures: rows, vehicle ids, then sums and counts of ranges and prices.
MEASURES = ["n", "_ids", "_rs", "_rn", "_ms", "_mn", "_kr", "_krs", "_krn", "_km", "_kms", "_kmn"]


def summary_measures(rows_col, ids, rng, msrp, range_unknown, msrp_unknown) -> list[Column]:
    """Mergeable partial measures of fact rows: counts and sums that later add up.

    ``rows_col`` counts rows (a literal 1 for fact rows, or a count column to sum).
    """
    known_r, known_m = ~range_unknown, ~msrp_unknown
    return [
        F.sum(rows_col).alias("n"),
        F.sum(F.when(ids.isNotNull(), rows_col).otherwise(0)).alias("_ids"),
        F.sum(rng * rows_col).alias("_rs"),
        F.sum(F.when(rng.isNotNull(), rows_col).otherwise(0)).alias("_rn"),
        F.sum(msrp * rows_col).alias("_ms"),
        F.sum(F.when(msrp.isNotNull(), rows_col).otherwise(0)).alias("_mn"),
        F.sum(F.when(known_r, rows_col).otherwise(0)).alias("_kr"),
        F.sum(F.when(known_r, rng * rows_col)).alias("_krs"),
        F.sum(F.when(known_r & rng.isNotNull(), rows_col).otherwise(0)).alias("_krn"),
        F.sum(F.when(known_m, rows_col).otherwise(0)).alias("_km"),
        F.sum(F.when(known_m, msrp * rows_col)).alias("_kms"),
        F.sum(F.when(known_m & msrp.isNotNull(), rows_col).otherwise(0)).alias("_kmn"),
    ]


def fact_counts(fact: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Fact rows reduced to mergeable measures per combination of ``keys``.

    ``n`` is the row count (all the marts need); the other columns carry the sums
    and counts behind the fact's averages.
    """
    return fact.groupBy(*keys).agg(*summary_measures(
        F.lit(1), F.col("dol_vehicle_id"), F.col("electric_range_miles"), F.col("base_msrp_usd"),
        F.col("is_range_unknown"), F.col("is_msrp_unknown")))


def star_counts(fact: DataFrame, vehicle: DataFrame, geography: DataFrame) -> DataFrame:
    """The star frame of a fact: measures per key combination with vehicle and place attributes."""
    v = vehicle.select("vehicle_key", "make", "model", "ev_type_full", "ev_type_short",
                       "cafv_eligibility", "is_tesla", "is_bev", "make_tier")
    g = geography.select("geo_key", "state_code", "county", "region_group")
    return fact_counts(fact).join(v, "vehicle_key", "left").join(g, "geo_key", "left")


def _total(c: str = "n") -> Column:
    return F.sum(c).cast("bigint")


def _rank_desc(partition: list[str], value: str) -> Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    return F.rank().over(w.orderBy(F.col(value).desc())).cast("bigint")


def agg_yoy_growth(star: DataFrame) -> DataFrame:
    """Per model year and short type: count, running total, previous year present, growth, year share."""
    base = (star
            .groupBy(F.col("date_key").alias("model_year"), "ev_type_short")
            .agg(_total().alias("registrations")))
    by_type = Window.partitionBy("ev_type_short").orderBy(F.col("model_year").asc_nulls_last())
    prev = F.lag("registrations").over(by_type)
    running = F.sum("registrations").over(by_type.rowsBetween(Window.unboundedPreceding, 0))
    year_total = F.sum("registrations").over(Window.partitionBy("model_year"))
    out = base.select(
        "model_year", "ev_type_short", "registrations",
        running.cast("bigint").alias("cumulative_registrations"),
        prev.cast("bigint").alias("prev_year_registrations"),
        year_total.alias("_year_total"))
    return out.select(
        "model_year", "ev_type_short", "registrations", "cumulative_registrations",
        "prev_year_registrations",
        F.when(F.col("prev_year_registrations") > 0,
               pct(F.col("registrations") - F.col("prev_year_registrations"),
                   F.col("prev_year_registrations"))).alias("yoy_growth_pct"),
        pct(F.col("registrations"), F.col("_year_total")).alias("pct_of_year_total"))


def agg_regional_adoption(star: DataFrame) -> DataFrame:
    """In-state counts per state, county, region and short type, with BEV split and rank."""
    base = (star.where(F.col("is_wa_record"))
            .groupBy("state_code", "county", "region_group", "ev_type_short")
            .agg(_total().alias("registrations"),
                 F.sum(F.when(F.col("is_bev"), F.col("n")).otherwise(0)).cast("bigint").alias("bev_count"),
                 F.sum(F.when(~F.col("is_bev"), F.col("n")).otherwise(0)).cast("bigint").alias("phev_count")))
    return base.select(
        "state_code", "county", "region_group", "ev_type_short", "registrations",
        "bev_count", "phev_count",
        pct(F.col("bev_count"), F.col("registrations")).alias("bev_pct"),
        _rank_desc(["ev_type_short"], "registrations").alias("county_rank"))


def agg_market_share(star: DataFrame) -> DataFrame:
    """Counts per make, tier, Tesla flag, state, region and type; share and rank within state and type."""
    keys = ["make", "make_tier", "is_tesla", "state_code", "region_group", "ev_type_short"]
    base = (star.groupBy(*keys)
            .agg(_total().alias("registrations")))
    part = Window.partitionBy("state_code", "ev_type_short")
    return base.select(
        *keys, "registrations",
        pct(F.col("registrations"), F.sum("registrations").over(part)).alias("market_share_pct"),
        _rank_desc(["state_code", "ev_type_short"], "registrations").alias("make_rank"))


def agg_cafv_eligibility(star: DataFrame) -> DataFrame:
    """Counts per short type, full type and eligibility; share of all and within short type."""
    keys = ["ev_type_short", "ev_type_full", "cafv_eligibility"]
    base = (star.groupBy(*keys)
            .agg(_total().alias("registrations")))
    return base.select(
        *keys, "registrations",
        pct(F.col("registrations"),
            F.sum("registrations").over(Window.partitionBy(F.lit(0)))).alias("pct_of_total"),
        pct(F.col("registrations"),
            F.sum("registrations").over(Window.partitionBy("ev_type_short"))).alias("pct_within_ev_type"))


def agg_model_trends(star: DataFrame) -> DataFrame:
    """Counts per make, model, type, tier and year; previous year present, momentum, rank in year."""
    base = (star
            .groupBy("make", "model", "ev_type_short", "make_tier",
                     F.col("date_key").alias("model_year"))
            .agg(_total().alias("registrations")))
    series = Window.partitionBy("make", "model", "ev_type_short") \
        .orderBy(F.col("model_year").asc_nulls_last())
    prev = F.lag("registrations").over(series).cast("bigint")
    out = base.select("make", "model", "ev_type_short", "make_tier", "model_year", "registrations",
                      prev.alias("prev_year_registrations"),
                      _rank_desc(["model_year"], "registrations").alias("rank_in_year"))
    return out.select(
        "make", "model", "ev_type_short", "make_tier", "model_year", "registrations",
        "prev_year_registrations",
        F.when(F.col("prev_year_registrations") > 0,
               pct(F.col("registrations") - F.col("prev_year_registrations"),
                   F.col("prev_year_registrations"))).alias("yoy_momentum_pct"),
        "rank_in_year")
