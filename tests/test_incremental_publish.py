"""Incremental stage upserts, publication and format migration."""

from datetime import datetime

from pyspark.sql import functions as F

from regstar.operators.cleanse import bronze_to_stage
from regstar.plans import publish
from regstar.plans.batch import Pipeline
from regstar.plans.build import BatchBuild
from regstar.plans.stage_store import StageStore
from regstar.sources import bronze, tables
from tests.helpers import flat_frame, plan_of, rows_of, vehicle

NOW = datetime(2023, 9, 1)


def test_upsert_over_arrivals_equals_full_rebuild(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    docs = tables.documents(spark, folder)
    records = tables.records(spark, folder)
    times = sorted(r["load_timestamp"] for r in docs.select("load_timestamp").distinct().collect())
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    store = StageStore(spark, f"{scratch}/store", merge_every=1)
    for cond in (F.col("load_timestamp") < cut1,
                 (F.col("load_timestamp") >= cut1) & (F.col("load_timestamp") < cut2),
                 F.col("load_timestamp") >= cut2):
        store.apply(bronze.flatten_records(docs.where(cond), records), NOW)
    full = bronze_to_stage(bronze.flatten_records(docs, records), NOW)
    assert rows_of(store.stage().drop("silver_load_ts").collect()) == \
        rows_of(full.drop("silver_load_ts").collect())


def test_later_arrival_only_replaces_when_it_wins(spark, scratch):
    store = StageStore(spark, f"{scratch}/store")
    # Made-up arrivals: id 1 first valid at index 3, then a file with it at index 0;
    # id 2 first valid, then an invalid copy at a lower index removes it.
    store.apply(flat_frame(spark, [vehicle(s21="x")] * 3 + [vehicle(s13="2001"),
                                                            vehicle(s21="2")], "a.json",
                           datetime(2023, 1, 1)), NOW)
    store.apply(flat_frame(spark, [vehicle(s13="2005"), vehicle(s21="2", s16=None)], "b.json",
                           datetime(2023, 2, 1)), NOW)
    got = {r["dol_vehicle_id"]: r["model_year"] for r in store.stage().collect()}
    assert got == {"1": 2005, "x": 2020}


def test_publish_and_migrate(spark, data_dir, scratch):
    p = Pipeline.from_folder(spark, f"{data_dir}/sf0.001", NOW)
    tables_ = {"dim_vehicle": p.dim_vehicle, "dim_date": p.dim_date}
    manifest = {r["table_name"]: r["row_count"]
                for r in publish.publish_tables(tables_, f"{scratch}/pub").collect()}
    assert manifest == {"dim_vehicle": p.dim_vehicle.count(), "dim_date": 28}
    assert publish.read_published(spark, f"{scratch}/pub", "dim_date").count() == 28
    report = {r["table_name"]: r for r in
              publish.migrate_tables(tables_, f"{scratch}/mig", "orc").collect()}
    assert all(r["status"] == "OK" and r["missing_rows"] == 0 for r in report.values())
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    r = publish.reconcile(left, right).first()
    assert (r["source_rows"], r["target_rows"], r["missing_rows"], r["extra_rows"]) == (3, 3, 1, 1)


def test_a_retry_after_a_failure_leaves_no_trace(spark, scratch, monkeypatch):
    store = StageStore(spark, f"{scratch}/store")
    # Made-up arrival with one invalid record; the first attempt fails after its quarantine rows.
    arrival = flat_frame(spark, [vehicle(), vehicle(s21="2", s8=None)], "a.json")
    with monkeypatch.context() as m:
        m.setattr("regstar.plans.stage_store.dedup_winners", lambda *_: 1 / 0)
        try:
            store.apply(arrival, NOW)
        except ZeroDivisionError:
            pass
    store.apply(arrival, NOW)
    assert store.rejected().count() == 1 and store.stage().count() == 1


def test_an_opened_set_stays_with_its_version(spark, scratch):
    publish.publish_tables({"a": spark.range(1), "b": spark.range(1)}, f"{scratch}/pub")
    opened = publish.open_published(spark, f"{scratch}/pub")
    publish.publish_tables({"a": spark.range(5), "b": spark.range(5)}, f"{scratch}/pub")
    assert opened["a"].count() == opened["b"].count() == 1
    assert publish.read_published(spark, f"{scratch}/pub", "b").count() == 5


def test_load_audit_records_each_load_once(spark, data_dir, scratch):
    builds = [BatchBuild(spark, f"{data_dir}/sf0.001", f"{scratch}/build") for _ in range(2)]
    first, again = (b.load_audit().count() for b in builds)
    assert first == again == tables.documents(spark, f"{data_dir}/sf0.001").count()


def test_the_fact_stored_by_year_comes_back_whole(spark, data_dir, scratch):
    fact = Pipeline.from_folder(spark, f"{data_dir}/odd", NOW).fact.cache()
    publish.write_by_year(fact.withColumn("date_key", F.lit(1950).cast("bigint")), f"{scratch}/fact")
    publish.write_by_year(fact, f"{scratch}/fact")
    back = publish.read_by_year(spark, f"{scratch}/fact")
    assert back.dtypes == fact.dtypes
    assert rows_of(back.collect()) == rows_of(fact.collect())
    year = back.where("date_key = 2020")
    assert rows_of(year.collect()) == rows_of(fact.where("date_key = 2020").collect())
    assert "PartitionFilters: [isnotnull(date_key" in plan_of(year)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    publish.write_by_year(fact.limit(0), f"{scratch}/fact")
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert publish.read_by_year(spark, f"{scratch}/fact").collect() == []
    fact.unpersist()


def test_changes_between_publications_use_their_own_keys(spark, scratch):
    opened = []
    # Made-up registers: the second has an earlier make, so all vehicle keys move.
    for records in ([vehicle()], [vehicle(), vehicle(s21="2", s14="AUDI"), vehicle(s21="3", s9="Clark", s12=None)]):
        p = Pipeline(spark.range(0), None, NOW, flat=flat_frame(spark, records))
        publish.publish_tables({"fact_registrations": p.fact, "dim_vehicle": p.dim_vehicle,
                                "dim_geography": p.dim_geography}, f"{scratch}/pub")
        opened.append(publish.open_published(spark, f"{scratch}/pub"))
    assert rows_of(publish.registration_changes(*opened).collect()) == rows_of([
        ("WA", "King", "BEV", 1, 2, 1), (None, None, "BEV", 0, 1, 1)])
