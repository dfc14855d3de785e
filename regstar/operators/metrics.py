"""Named measures over the star schema and re-aggregation of marts.

Fact measures are re-expressed as mergeable partial sums and counts per key
combination, so only combination-sized rows meet the dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.operators.marts import MEASURES, fact_counts

# Default re-aggregation of each mart measure: (output name, function, mart column).
MART_MEASURES = {
    "agg_yoy_growth": [("registration_count", "sum", "registrations"),
                       ("yoy_growth_pct", "avg", "yoy_growth_pct"),
                       ("cumulative_registrations", "sum", "cumulative_registrations"),
                       ("pct_of_year_total", "avg", "pct_of_year_total")],
    "agg_market_share": [("registration_count", "sum", "registrations"),
                         ("market_share_pct", "avg", "market_share_pct"),
                         ("make_rank", "min", "make_rank")],
    "agg_cafv_eligibility": [("vehicle_count", "sum", "registrations"),
                             ("pct_of_total", "avg", "pct_of_total"),
                             ("pct_within_ev_type", "avg", "pct_within_ev_type")],
    "agg_regional_adoption": [("ev_count", "sum", "registrations"),
                              ("bev_count", "sum", "bev_count"),
                              ("phev_count", "sum", "phev_count"),
                              ("bev_pct", "avg", "bev_pct"),
                              ("county_rank", "min", "county_rank")],
    "agg_model_trends": [("registration_count", "sum", "registrations"),
                         ("yoy_momentum_pct", "avg", "yoy_momentum_pct"),
                         ("rank_in_year", "min", "rank_in_year")],
}

_FUNCS = {"sum": lambda c: F.sum(c).cast("bigint"), "avg": lambda c: F.avg(c).cast("double"),
          "min": lambda c: F.min(c).cast("bigint")}


def _mean(total: str, count: str) -> Column:
    return F.when(F.sum(count) > 0, F.sum(total) / F.sum(count))


#: The fact's measures over mergeable sums and counts (``marts.fact_counts``).
STAR_MEASURES = {"total_registrations": lambda: F.coalesce(F.sum("_ids"), F.lit(0)).cast("bigint"),
                 "avg_electric_range": lambda: _mean("_rs", "_rn"),
                 "avg_msrp": lambda: _mean("_ms", "_mn")}

#: The star schema's dimensions, by the table that holds them.
STAR_DIMENSIONS = {
    "fact": ["dol_vehicle_id", "vehicle_key", "geo_key", "date_key", "utility_key", "is_wa_record",
             "is_range_unknown", "is_msrp_unknown"],
    "vehicle": ["vehicle_key", "make", "model", "ev_type_short", "ev_type_full", "cafv_eligibility",
                "is_tesla", "is_bev", "make_tier"],
    "geography": ["geo_key", "state_code", "county", "city", "zip_code", "region_group"],
    "date": ["date_key", "model_year", "decade", "era", "is_current_year"],
}
DIMENSION_NAMES = [f"{table}.{column}" for table, columns in STAR_DIMENSIONS.items() for column in columns]


def star_metrics(star: DataFrame, by: Sequence[str], where: Column | None = None,
                 measures: Sequence[str] = tuple(STAR_MEASURES)) -> DataFrame:
    """The chosen measures per value of ``by``, over the rows that ``where`` keeps.

    ``star`` holds mergeable measures with attributes: the marts' star frame, or
    ``star_schema``, whose columns are named table.column, such as 'vehicle.make'.
    """
    rows = star if where is None else star.where(where)
    return rows.groupBy(*[F.col(c) for c in by]).agg(*[STAR_MEASURES[m]().alias(m) for m in measures])


def star_schema(fact: DataFrame, vehicle: DataFrame, geography: DataFrame, dates: DataFrame,
                vehicles: bool = True) -> DataFrame:
    """Measures of the fact with all its dimensions, one struct column per table.

    Fact rows are first reduced to one row per combination of their own dimensions,
    without the vehicle id unless ``vehicles``. A key without a dimension row gives NULLs.
    """
    own = STAR_DIMENSIONS["fact"][0 if vehicles else 1:]
    rows = fact_counts(fact, own)
    rows = rows.select(F.struct(*own).alias("fact"), *MEASURES)
    for name, table, key in (("vehicle", vehicle, "vehicle_key"), ("geography", geography, "geo_key"),
                             ("date", dates, "date_key")):
        found = table.select(F.col(key).alias("_key"), F.struct(*STAR_DIMENSIONS[name]).alias(name))
        rows = rows.join(found, F.col(f"fact.{key}") == F.col("_key"), "left").drop("_key")
    return rows


def metrics_by_dimension(fact: DataFrame, vehicle: DataFrame, geography: DataFrame, dates: DataFrame,
                         dimensions: Sequence[str] = tuple(DIMENSION_NAMES),
                         measures: Sequence[str] = tuple(STAR_MEASURES),
                         where: Column | None = None) -> DataFrame:
    """(dimension, value, measures) for every value of each dimension, NULL included.

    Values are text. ``where`` may name any dimension. The vehicle id has about as many
    values as the fact has rows, so it is grouped apart from the others, which are
    unpivoted after the fact has been reduced to their combinations.
    """
    single = "fact.dol_vehicle_id"
    parts = []
    for chosen in ([single], [d for d in dimensions if d != single]):
        if not set(chosen) <= set(dimensions) or not chosen:
            continue
        star = star_schema(fact, vehicle, geography, dates, vehicles=single in chosen or where is not None)
        kept = star if where is None else star.where(where)
        values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                           for d in chosen])
        parts.append(star_metrics(kept.select(F.inline(values), *MEASURES), ["dimension", "value"],
                                  measures=measures))
    return reduce(DataFrame.unionByName, parts)


def with_partial_year(growth: DataFrame, partial_year: int = 2023) -> DataFrame:
    """The growth mart with is_partial_year, true for the export's incomplete year."""
    return growth.withColumn("is_partial_year",
                             F.coalesce(F.col("model_year") == partial_year, F.lit(False)))


def mart_metrics(mart: DataFrame, mart_name: str, by: Sequence[str], where: Column | None = None,
                 measures: Sequence[str] | None = None) -> DataFrame:
    """Re-aggregate one mart by ``by`` with the default function of each chosen measure (or of all)."""
    rows = mart if where is None else mart.where(where)
    return rows.groupBy(*by).agg(*[_FUNCS[f](c).alias(name) for name, f, c in MART_MEASURES[mart_name]
                                   if measures is None or name in measures])


def range_price_by_make(star: DataFrame) -> DataFrame:
    """Per make: vehicles, and mean range and price over rows whose value is known."""
    return star.groupBy("make").agg(
        F.sum("n").cast("bigint").alias("vehicles"),
        F.sum("_kr").cast("bigint").alias("known_range_vehicles"),
        _mean("_krs", "_krn").alias("avg_known_range"),
        F.sum("_km").cast("bigint").alias("known_msrp_vehicles"),
        _mean("_kms", "_kmn").alias("avg_known_msrp"))
