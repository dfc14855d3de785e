"""Quality checks pass and fail as declared; marts on hand-written records."""

from datetime import datetime

from pyspark.sql import functions as F

from regstar.operators import marts, metrics, quality
from regstar.plans.batch import Pipeline
from tests.helpers import flat_frame, rows_of, vehicle
from tests.test_cleanse import CASES

NOW = datetime(2023, 9, 1)


def _pipeline(spark, records):
    flat = flat_frame(spark, records)
    docs = flat.select("file_name", "load_timestamp").distinct()
    return Pipeline(docs, None, NOW, flat=flat)


def test_growth_mart_skips_missing_years(spark):
    p = _pipeline(spark, CASES)
    got = sorted(tuple(r) for r in p.mart("agg_yoy_growth").collect())
    assert got == [(2020, "BEV", 1, 1, None, None, 100.0), (2022, "BEV", 3, 4, 1, 200.0, 75.0),
                   (2022, "PHEV", 1, 1, None, None, 25.0)]
    assert p.dim_vehicle.count() == 3 and p.dim_geography.count() == 3
    assert p.dim_utility.count() == 1 and p.master_utility.count() == 2


def test_checks_pass_on_clean_input_and_fail_on_broken_input(spark):
    p = _pipeline(spark, CASES)
    gold = {r["test_name"]: r["failures"] for r in p.gold_tests().collect()}
    assert len(gold) == 19 and all(v == 0 for k, v in gold.items() if "agg_" not in k)
    silver = {r["test_name"]: r["status"] for r in p.silver_tests().collect()}
    assert len(silver) == 12 and set(silver.values()) == {"PASS"}
    # Made-up broken records: a second spelling of a make, a negative range, a
    # NULL year and a fuel-cell type.
    broken = _pipeline(spark, CASES + [vehicle(s21="20", s14="Tesla"), vehicle(s21="21", s18="-5"),
                                       vehicle(s21="22", s13="n/a"),
                                       vehicle(s21="23", s16="Fuel Cell Electric Vehicle")])
    silver = {r["test_name"]: r["failures"] for r in broken.silver_tests().collect()}
    assert silver["unique:dol_vehicle_id"] > 0
    # Both spellings of the make match every TESLA row, so silver holds the NULL-year
    # and fuel-cell rows twice.
    assert silver["not_null:model_year"] == 2 and silver["accepted_values:ev_type_full"] == 2
    gold = {r["test_name"]: r["failures"] for r in broken.gold_tests().collect()}
    assert gold["range_positive"] >= 1 and gold["unique:fact.dol_vehicle_id"] > 0
    assert gold["not_null:agg_yoy_growth.model_year"] == 1


def test_bronze_report(spark, data_dir):
    from regstar.sources import tables
    folder = f"{data_dir}/sf0.001"
    docs, recs = tables.documents(spark, folder), tables.records(spark, folder)
    latest = docs.agg({"load_timestamp": "max"}).first()[0]
    rows = {r["check_name"]: r for r in quality.bronze_quality_report(
        docs, recs, latest, rows=docs.count(), record_count=recs.groupBy("file_name").count()
        .agg({"count": "max"}).first()[0]).collect()}
    assert len(rows) == 6
    assert rows["CHECK 6: Load within 24hrs"]["status"] == "PASS"
    assert rows["CHECK 5: Dataset name match"]["status"] == "PASS"
    assert rows["CHECK 4: Meta columns = 28"]["actual_value"] == "28"
    late = quality.bronze_quality_report(docs, recs, datetime(2030, 1, 1)).collect()
    assert {r["check_name"]: r["status"] for r in late}["CHECK 6: Load within 24hrs"] == "FAIL"


def test_fact_from_stage_equals_fact_over_silver(spark, data_dir):
    from regstar.operators import fact as fact_ops
    p = Pipeline.from_folder(spark, f"{data_dir}/odd", NOW)
    over_silver = fact_ops.fact_registrations(p.silver, p.dim_vehicle, p.dim_geography,
                                              p.dim_utility, NOW)
    assert rows_of(p.fact.collect()) == rows_of(over_silver.collect())


def test_metrics_by_any_dimension_with_and_without_a_filter(spark):
    p = _pipeline(spark, CASES)
    tables = [p.fact.cache(), p.dim_vehicle, p.dim_geography, p.dim_date]
    full = metrics.metrics_by_dimension(*tables).collect()
    assert {r["dimension"] for r in full} == set(metrics.DIMENSION_NAMES) and len(metrics.DIMENSION_NAMES) == 28
    everything = metrics.metrics_by_dimension(*tables, where=F.col("date.model_year").isNotNull())
    assert rows_of(full) == rows_of(everything.collect())
    sums = {d: sum(r["total_registrations"] for r in full if r["dimension"] == d) for d in metrics.DIMENSION_NAMES}
    assert set(sums.values()) == {5}
    home = metrics.metrics_by_dimension(*tables, ["vehicle.ev_type_short"], ["total_registrations"],
                                        F.col("fact.is_wa_record"))
    assert home.columns == ["dimension", "value", "total_registrations"]
    assert sum(r["total_registrations"] for r in home.collect()) == 4
    growth = metrics.with_partial_year(p.mart("agg_yoy_growth"))
    m = metrics.mart_metrics(growth, "agg_yoy_growth", ["is_partial_year"], measures=["registration_count"])
    assert [tuple(r) for r in m.collect()] == [(False, 5)]
    tables[0].unpersist()


def test_star_from_stage_equals_star_of_the_fact(spark, data_dir):
    p = Pipeline.from_folder(spark, f"{data_dir}/odd", NOW)
    keys = ["date_key", "is_wa_record", "make", "model", "ev_type_full", "cafv_eligibility", "is_bev",
            "make_tier", "state_code", "county", "region_group"]
    total = [F.sum(m).alias(m) for m in marts.MEASURES]
    from_stage = p.star.groupBy(*keys).agg(*total)
    from_fact = marts.star_counts(p.fact, p.dim_vehicle, p.dim_geography).groupBy(*keys).agg(*total)
    assert rows_of(from_stage.collect()) == rows_of(from_fact.collect())


def test_load_audit_ids_follow_load_time(spark, data_dir):
    from regstar.sources import bronze, tables
    folder = f"{data_dir}/odd"
    docs, recs = tables.documents(spark, folder), tables.records(spark, folder)
    rows = bronze.audit_rows(bronze.documents_with_counts(docs, recs), NOW).orderBy("audit_id").collect()
    assert [r["audit_id"] for r in rows] == list(range(1, docs.count() + 1))
    times = [r["load_start_time"] for r in rows]
    assert times == sorted(times)
    counts = {r["file_name"]: r["record_count"]
              for r in recs.groupBy("file_name").agg({"*": "count"})
              .withColumnRenamed("count(1)", "record_count").collect()}
    for r in rows:
        meta_null = docs.where((docs.file_name == r["file_name"])
                               & (docs.load_timestamp == r["load_start_time"])).first()["meta"] is None
        assert r["records_loaded"] == (None if meta_null else counts.get(r["file_name"], 0))
        assert r["records_failed"] == 0 and r["load_status"] == "SUCCESS"


def test_silver_ids_lead_to_the_masters_values(spark):
    # Made-up spellings: 'Tesla' and 'TESLA' are two raw masters that match the same vehicles.
    p = _pipeline(spark, [vehicle(), vehicle(s21="2", s14="Tesla"), vehicle(s21="3", s14="AUDI", s23=None)])
    assert rows_of(p.master_make_model.select("make_model_id", "make", "model").collect()) == rows_of(
        [(1, "AUDI", "MODEL 3"), (2, "TESLA", "MODEL 3"), (3, "Tesla", "MODEL 3")])
    got = p.silver.select("dol_vehicle_id", "make_model_id", "ev_type_id", "utility_id", "geo_id").collect()
    # The raw county 'King' and city 'Seattle' equal their cleansed forms, so the place is found.
    assert rows_of(got) == rows_of([("1", 2, 1, 1, 1), ("1", 3, 1, 1, 1), ("2", 2, 1, 1, 1), ("2", 3, 1, 1, 1),
                                    ("3", 1, 1, None, 1)])
