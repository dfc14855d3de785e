"""Canned serving queries over the marts and the fact.

Top-k queries sort by the measure and then by the grouping columns, so ties are
settled the same way on every run; Spark plans ``orderBy().limit(k)`` as a
distributed top-k that keeps k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstar import domain as d
from regstar.functions.numbers import pct, round_half_away


def _grand_total(col: str):
    return F.sum(col).over(Window.partitionBy(F.lit(0)))


def yoy_growth_trend(growth: DataFrame) -> DataFrame:
    """The growth mart as a year-by-type trend."""
    return growth.select(
        "model_year", "ev_type_short",
        F.col("registrations").alias("registration_count"),
        "yoy_growth_pct", "cumulative_registrations", "pct_of_year_total",
    ).orderBy(F.col("model_year").asc_nulls_last(), F.col("ev_type_short").asc_nulls_last())


def regional_adoption(regional: DataFrame, k: int = 10, denominator: int | None = None) -> DataFrame:
    """Top k counties by registrations with region and share of all in-state registrations.

    The denominator defaults to the whole mart's total, taken before the limit.
    """
    grouped = regional.groupBy("county", "region_group").agg(
        F.sum("registrations").cast("bigint").alias("total_evs"))
    den = F.lit(denominator) if denominator is not None else _grand_total("total_evs")
    shares = grouped.select("county", "region_group", "total_evs",
                            pct(F.col("total_evs"), den).alias("wa_share_pct"))
    return shares.orderBy(F.col("total_evs").desc(), F.col("county").asc_nulls_last(),
                          F.col("region_group").asc_nulls_last()).limit(k)


def bev_vs_phev_penetration(market_share: DataFrame, denominator: int | None = None) -> DataFrame:
    """Total per short type and its share of all registrations, largest first."""
    grouped = market_share.groupBy("ev_type_short").agg(
        F.sum("registrations").cast("bigint").alias("total"))
    den = F.lit(denominator) if denominator is not None else _grand_total("total")
    return grouped.select("ev_type_short", "total",
                          pct(F.col("total"), den).alias("market_share_pct")) \
        .orderBy(F.col("total").desc(), F.col("ev_type_short").asc_nulls_last())


def tesla_vs_others(market_share: DataFrame, state: str = d.HOME_STATE) -> DataFrame:
    """Tesla against all other makers in one state: total and share of the state."""
    rows = market_share.where(F.col("state_code") == state)
    group = F.when(F.col("is_tesla"), F.lit("Tesla")).otherwise(F.lit("Other"))
    grouped = rows.groupBy(group.alias("manufacturer_group"), "state_code").agg(
        F.sum("registrations").cast("bigint").alias("total"))
    return grouped.select("manufacturer_group", "state_code", "total",
                          pct(F.col("total"), _grand_total("total")).alias("share_pct")) \
        .orderBy(F.col("total").desc(), "manufacturer_group")


def cafv_eligibility_breakdown(eligibility: DataFrame) -> DataFrame:
    """The eligibility mart: count, share of all and share within type, largest first."""
    return eligibility.select(
        "ev_type_short", "cafv_eligibility",
        F.col("registrations").alias("vehicle_count"),
        F.col("pct_of_total").alias("eligibility_pct"),
        F.col("pct_within_ev_type").alias("type_eligibility_pct"),
    ).orderBy(F.col("vehicle_count").desc(), F.col("ev_type_short").asc_nulls_last(),
              F.col("cafv_eligibility").asc_nulls_last(),
              F.col("type_eligibility_pct").asc_nulls_last())


def trending_models(trends: DataFrame, year: int = 2022, k: int = 10) -> DataFrame:
    """Models ranked within the top k of one model year (ties can give more than k rows)."""
    return trends.where((F.col("model_year") == year) & (F.col("rank_in_year") <= k)).select(
        "make", "model", "model_year",
        F.col("registrations").alias("registration_count"),
        "rank_in_year", "yoy_momentum_pct",
    ).orderBy("rank_in_year", F.col("make").asc_nulls_last(), F.col("model").asc_nulls_last(),
              F.col("registration_count").desc())


def total_overview(star: DataFrame) -> DataFrame:
    """One-row overview: vehicles, distinct makes and models, year span, type and in-state counts.

    ``star`` holds counted fact rows with their attributes, as the marts take them.
    """
    return star.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_vehicles"),
        F.count_distinct("make").cast("bigint").alias("unique_makes"),
        F.count_distinct("model").cast("bigint").alias("unique_models"),
        F.min("date_key").cast("bigint").alias("earliest_year"),
        F.max("date_key").cast("bigint").alias("latest_year"),
        F.coalesce(F.sum(F.when(F.col("ev_type_short") == "BEV", F.col("n"))), F.lit(0))
         .cast("bigint").alias("bev_count"),
        F.coalesce(F.sum(F.when(F.col("ev_type_short") == "PHEV", F.col("n"))), F.lit(0))
         .cast("bigint").alias("phev_count"),
        F.coalesce(F.sum(F.when(F.col("is_wa_record"), F.col("n"))), F.lit(0))
         .cast("bigint").alias("wa_vehicles"))


def total_vehicles(fact: DataFrame) -> DataFrame:
    """Fact row count as a consumer of the published tables sees it (or the sum of fact counts)."""
    if "n" in fact.columns:
        return fact.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_vehicles"))
    return fact.agg(F.count(F.lit(1)).cast("bigint").alias("total_vehicles"))


def recent_growth(growth: DataFrame, since: int = 2020) -> DataFrame:
    """Count and growth by model year and type from ``since`` on."""
    return growth.where(F.col("model_year") >= since).select(
        "model_year", "ev_type_short", "registrations", "yoy_growth_pct",
    ).orderBy("model_year", F.col("ev_type_short").asc_nulls_last())


def top_makes(market_share: DataFrame, state: str = d.HOME_STATE, k: int = 5) -> DataFrame:
    """Top k makes in a state by total, with the plain mean of their share percents.

    The mean is computed exactly in hundredths and rounded half away from zero.
    """
    rows = market_share.where(F.col("state_code") == state)
    hundredths = F.round(F.col("market_share_pct").cast("decimal(20,2)") * 100).cast("bigint")
    grouped = rows.groupBy("make").agg(
        F.sum("registrations").cast("bigint").alias("total"),
        F.sum(hundredths).alias("_h"), F.count("market_share_pct").alias("_n"))
    return grouped.select("make", "total",
                          round_half_away(F.col("_h"), F.col("_n") * 100).alias("share_pct")) \
        .orderBy(F.col("total").desc(), F.col("make").asc_nulls_last()).limit(k)


def top_counties(regional: DataFrame, k: int = 10) -> DataFrame:
    """Top k counties by registrations in the regional mart, with their region."""
    grouped = regional.groupBy("county", "region_group").agg(
        F.sum("registrations").cast("bigint").alias("evs"))
    return grouped.orderBy(F.col("evs").desc(), F.col("county").asc_nulls_last(),
                           F.col("region_group").asc_nulls_last()).limit(k)


def registrations_by_utility(stage: DataFrame) -> DataFrame:
    """Vehicles per electric utility, to plan charging load.

    A vehicle counts once for each different utility it names, so shares can exceed 100
    in total; vehicles that name none count under NULL.
    """
    parts = F.transform(F.split(F.coalesce("electric_utility", F.lit("")), r"\|\|"), lambda x: F.trim(x))
    named = stage.select(F.array_distinct(F.filter(parts, lambda x: x != "")).alias("names"),
                         F.coalesce(F.col("ev_type_full").startswith("Battery"), F.lit(False)).alias("bev"))
    each = named.select("bev", (F.size("names") > 1).alias("shared"),
                        F.posexplode_outer("names").alias("place", "utility_name"))
    # Each vehicle has one first row, so these add up to all vehicles.
    groups = each.groupBy("utility_name").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_if("bev").alias("bev_count"),
        F.count_if(~F.col("bev")).alias("phev_count"), F.count_if("shared").alias("shared_vehicles"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("firsts"))
    every = F.sum("firsts").over(Window.partitionBy(F.lit(0)))
    return groups.withColumn("pct_of_vehicles", pct(F.col("vehicles"), every)).drop("firsts")
