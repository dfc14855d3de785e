"""Data-quality checks and reports.

Checks on one table are fused: all NULL and accepted-value counts of a table come
from one aggregation, whose single row is unpivoted with ``inline``. Uniqueness
is a grouped count and relationships are anti joins against the distinct parent
keys. Reports are (test_name, failures, status) rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar import domain as d
from regstar.functions.times import ntz, ntz_text


def _rows(df_one_row: DataFrame, named: Sequence[tuple[str, Column]]) -> DataFrame:
    """Unpivot one aggregate row into (test_name, failures) rows."""
    structs = [F.struct(F.lit(name).alias("test_name"), value.cast("bigint").alias("failures"))
               for name, value in named]
    return df_one_row.select(F.inline(F.array(*structs)))


def column_checks(df: DataFrame, table: str | None, not_null: Sequence[str] = (),
                  accepted: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """NULL counts and out-of-list counts of several columns in one pass."""
    prefix = f"{table}." if table else ""
    aggs, names = [], []
    for c in not_null:
        names.append(f"not_null:{prefix}{c}")
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{len(aggs)}"))
    for c, values in (accepted or {}).items():
        names.append(f"accepted_values:{prefix}{c}")
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"_n{len(aggs)}"))
    one = df.agg(*aggs)
    return _rows(one, [(n, F.col(f"_n{i}")) for i, n in enumerate(names)])


def unique_check(df: DataFrame, column: str, name: str) -> DataFrame:
    """Number of non-NULL values occurring more than once (partial counts before the shuffle)."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
             .agg(F.count_if(F.col("_c") > 1).alias("_f")))
    return _rows(dup, [(name, F.col("_f"))])


def relationship_check(child: DataFrame, column: str, parent: DataFrame, key: str,
                       name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(key).alias("_pk")).distinct()
    orphans = (child.select(F.col(column).alias("_ck")).where(F.col("_ck").isNotNull())
                    .join(keys, F.col("_ck") == F.col("_pk"), "left_anti")
                    .agg(F.count(F.lit(1)).alias("_f")))
    return _rows(orphans, [(name, F.col("_f"))])


def count_check(df: DataFrame, name: str) -> DataFrame:
    return _rows(df.agg(F.count(F.lit(1)).alias("_f")), [(name, F.col("_f"))])


def report(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack check rows and add PASS/FAIL."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", "failures",
                      F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
                      .alias("status"))


def range_positive_violations(fact: DataFrame) -> DataFrame:
    """Fact rows flagged with a known range whose range is NULL or not positive."""
    return fact.where(~F.col("is_range_unknown")
                      & (F.col("electric_range_miles").isNull() | (F.col("electric_range_miles") <= 0))) \
        .select("dol_vehicle_id", "electric_range_miles")


def silver_quality_tests(silver: DataFrame, make_model: DataFrame, geography: DataFrame,
                         ev_type: DataFrame, utility: DataFrame) -> DataFrame:
    """The twelve silver tests: uniqueness, not-null, accepted types, master relationships."""
    return report([
        unique_check(silver, "dol_vehicle_id", "unique:dol_vehicle_id"),
        column_checks(silver, None,
                      not_null=["dol_vehicle_id", "vin_partial", "make", "ev_type_full",
                                "model_year", "bronze_row_hash"],
                      accepted={"ev_type_full": d.ACCEPTED_EV_TYPES}),
        relationship_check(silver, "make_model_id", make_model, "make_model_id",
                           "relationships:make_model_id"),
        relationship_check(silver, "ev_type_id", ev_type, "ev_type_id", "relationships:ev_type_id"),
        relationship_check(silver, "utility_id", utility, "utility_id", "relationships:utility_id"),
        relationship_check(silver, "geo_id", geography, "geo_id", "relationships:geo_id"),
    ])


def gold_quality_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """The declared gold tests over dimensions, fact and marts.

    ``tables`` maps dim_date, dim_vehicle, dim_geography, dim_utility, fact and the
    five mart names to their frames.
    """
    keys = {"dim_date": "date_key", "dim_vehicle": "vehicle_key", "dim_geography": "geo_key",
            "dim_utility": "utility_key", "fact": "dol_vehicle_id"}
    mart_cols = {"agg_yoy_growth": "model_year", "agg_regional_adoption": "state_code",
                 "agg_market_share": "make", "agg_cafv_eligibility": "ev_type_short",
                 "agg_model_trends": "make"}
    parts = []
    for t, c in keys.items():
        parts.append(unique_check(tables[t], c, f"unique:{t}.{c}"))
        accepted = {"ev_type_short": ("BEV", "PHEV")} if t == "dim_vehicle" else None
        parts.append(column_checks(tables[t], t, not_null=[c], accepted=accepted))
    for t, c in mart_cols.items():
        parts.append(column_checks(tables[t], t, not_null=[c]))
    fact = tables["fact"]
    parts.append(relationship_check(fact, "vehicle_key", tables["dim_vehicle"], "vehicle_key",
                                    "relationships:fact.vehicle_key"))
    parts.append(relationship_check(fact, "geo_key", tables["dim_geography"], "geo_key",
                                    "relationships:fact.geo_key"))
    parts.append(count_check(range_positive_violations(fact), "range_positive"))
    return report(parts)


def bronze_quality_report(documents: DataFrame, records: DataFrame, now,
                          rows: int = 1, record_count: int = d.EXPECTED_RECORD_COUNT,
                          columns: int = d.EXPECTED_COLUMN_COUNT,
                          name: str = d.EXPECTED_DATASET_NAME,
                          hours: int = d.FRESHNESS_HOURS) -> DataFrame:
    """The six bronze checks as (check_name, status, actual_value, expected_value) strings.

    One aggregation over the bronze rows (with their record counts) measures all
    six values; the row is then unpivoted. A NULL measurement fails its check.
    """
    from regstar.sources.bronze import documents_with_counts

    docs = documents_with_counts(documents, records)
    m = docs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("meta").isNull()).alias("null_docs"),
        F.max("record_count").alias("max_records"),
        F.max(F.array_size(F.col("meta.view.columns"))).alias("max_columns"),
        F.max(F.col("meta.view.name")).alias("max_name"),
        F.max("load_timestamp").alias("latest"))
    since = now - timedelta(hours=hours) if hasattr(now, "year") else None
    checks = [
        (f"CHECK 1: Row count = {rows}", F.col("rows") == rows, F.col("rows").cast("string"), str(rows)),
        ("CHECK 2: RAW_DATA not NULL", F.col("null_docs") == 0, F.col("null_docs").cast("string"), "0"),
        (f"CHECK 3: Data array = {record_count}", F.col("max_records") == record_count,
         F.col("max_records").cast("string"), str(record_count)),
        (f"CHECK 4: Meta columns = {columns}", F.col("max_columns") == columns,
         F.col("max_columns").cast("string"), str(columns)),
        ("CHECK 5: Dataset name match", F.col("max_name") == name, F.col("max_name"), name),
        (f"CHECK 6: Load within {hours}hrs", F.col("latest") >= ntz(since),
         ntz_text(F.col("latest")), f"Within last {hours} hours"),
    ]
    structs = [F.struct(F.lit(n).alias("check_name"),
                        F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                        actual.alias("actual_value"), F.lit(expected).alias("expected_value"))
               for n, ok, actual, expected in checks]
    return m.select(F.inline(F.array(*structs)))
