"""JSON landing, the document stream and the arrival-triggered refresh."""

import json
import os
from datetime import datetime

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from regstar.functions.times import run_time
from regstar.plans.batch import Pipeline
from regstar.plans.publish import write_counted
from regstar.sources import landing
from tests.helpers import rows_of, vehicle

META = {"view": {"name": "Registered Plug-in Vehicles - Statewide Extract",
                 "columns": [{"fieldName": f"c{i}", "dataTypeName": "text"} for i in range(28)]}}

# Made-up export documents: a duplicate id across files, an invalid record, a NULL
# record and a short record.
DOC_A = [vehicle(), vehicle(s21="2", s13="2022"), vehicle(s21="3", s8=None), None]
DOC_B = [vehicle(s13="2021"), vehicle(s21="4", s14="RIVIAN", s9="Spokane"), ["x"] * 10]


def _write(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("null" if data is None else json.dumps({"meta": META, "data": data}))


def test_documents_round_trip(spark, scratch):
    _write(scratch, "landing/a.json", DOC_A)
    _write(scratch, "landing/b.json", DOC_B)
    _write(scratch, "landing/empty.json", None)
    now = datetime(2026, 3, 1, 12, 0, 0)
    bronze = landing.read_documents(spark, scratch, now)
    rows = {r["file_name"]: r for r in bronze.collect()}
    assert sorted(rows) == ["landing/a.json", "landing/b.json", "landing/empty.json"]
    assert rows["landing/empty.json"]["raw_data"] is None
    assert {r["load_timestamp"] for r in rows.values()} == {now}
    flat = landing.bronze_flat(bronze).collect()
    got = sorted((r["file_name"], r["record_index"], r["record"]) for r in flat
                 if r["record"] is not None)
    want = sorted([("landing/a.json", i, rec) for i, rec in enumerate(DOC_A) if rec is not None]
                  + [("landing/b.json", i, rec) for i, rec in enumerate(DOC_B)])
    assert got == want
    assert len(flat) == len(DOC_A) + len(DOC_B)
    log = landing.bronze_log(bronze).where("meta is not null").collect()
    assert all(r["meta"]["view"]["name"] == META["view"]["name"] for r in log)


def test_malformed_file_aborts_the_load(spark, scratch):
    _write(scratch, "landing/a.json", DOC_A)
    with open(os.path.join(scratch, "landing/bad.json"), "w") as fh:
        fh.write('{"meta": {"view": ')  # deliberately truncated JSON
    target = os.path.join(scratch, "bronze")
    with pytest.raises(Exception):
        landing.append_bronze(landing.read_documents(spark, os.path.join(scratch, "landing"),
                                                     run_time()), target)
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))


#: Made-up file contents: those that are one JSON value, and those that aren't.
SOUND = {"plain": '{"a": [1, 2]}', "spaced": ' \n{"a": 1}\n ', "null": "null", "mark": '\ufeff{"a": 1}', "number": "3",
         "brackets": '{"a": "]}"}'}
BROKEN = {"cut": '{"a": [1, 2]', "bracket": '{"a": [1]}]', "brace": '{"a": 1}}', "two": '{"a": 1}{"b": 2}',
          "listed": '{"a": 1}, "b"', "keyed": '{"a": 1}, "b": 2', "word": '{"a": 1} x', "note": '{"a": 1} // x',
          "blank": " \n", "comma": '{"a": 1},', "closed": '{"a": 1}],[2', "tab": '{"a": "\t"}', "bytes": b'{"a": "\xff"}'}


def test_malformed_documents_are_all_listed_and_each_aborts_a_load(spark, scratch):
    for name, content in (SOUND | BROKEN).items():
        for folder in ("all", name):
            os.makedirs(os.path.join(scratch, folder), exist_ok=True)
            with open(os.path.join(scratch, folder, f"{name}.json"), "wb") as file:
                file.write(content if isinstance(content, bytes) else content.encode())
    found = landing.malformed_documents(spark, os.path.join(scratch, "all")).collect()
    assert {r["file_name"] for r in found} == {f"{name}.json" for name in BROKEN} and all(r["problem"] for r in found)
    for name in SOUND:
        assert landing.read_documents(spark, os.path.join(scratch, name), run_time()).count() == 1
        landing.append_bronze(landing.read_documents(spark, os.path.join(scratch, name), run_time()), f"{scratch}/bronze")
    for name in BROKEN:
        with pytest.raises(Exception, match=f"malformed document {name}.json"):
            landing.append_bronze(landing.read_documents(spark, os.path.join(scratch, name), run_time()),
                                  f"{scratch}/bronze")
    assert spark.read.parquet(f"{scratch}/bronze").count() == len(SOUND)


def _batch_fact(spark, folder):
    bronze = landing.read_documents(spark, folder, run_time())
    return Pipeline.from_bronze(bronze).fact.drop("silver_load_ts", "gold_loaded_at")


def _files(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name))
            for at, _, names in os.walk(folder) for name in names}


def test_listing_and_pattern(spark, scratch):
    for name in ["landing/ev_population_1.json", "landing/EV_POPULATION_2.JSON", "landing/readme.txt",
                 "landing/evXpopulation.json"]:
        _write(scratch, name, DOC_A)
    listing = landing.list_files(spark, scratch)
    names = sorted(r["file_name"] for r in listing.collect())
    assert names == ["landing/EV_POPULATION_2.JSON", "landing/evXpopulation.json",
                     "landing/ev_population_1.json", "landing/readme.txt"]
    got = sorted(r["file_name"] for r in landing.match_listing(listing).collect())
    assert got == ["landing/EV_POPULATION_2.JSON", "landing/evXpopulation.json",
                   "landing/ev_population_1.json"]
    upper = sorted(r["file_name"] for r in landing.match_listing(listing, "%EV_POPULATION%").collect())
    assert upper == got
    sizes = {r["file_name"]: r["size_bytes"] for r in listing.collect()}
    assert sizes["landing/readme.txt"] == os.path.getsize(os.path.join(scratch, "landing/readme.txt"))


def test_catalog_and_summary_from_landed_documents(spark, scratch):
    from regstar.sources import bronze as bronze_ops
    _write(scratch, "landing/a.json", DOC_A)
    _write(scratch, "landing/empty.json", None)
    landed = landing.read_documents(spark, scratch, datetime(2026, 3, 1))
    log = landing.bronze_log(landed)
    catalog = bronze_ops.column_catalog(log).collect()
    assert len(catalog) == 28 and sorted(r["col_position"] for r in catalog) == list(range(28))
    counts = {r["file_name"]: r["record_count"] for r in landing.bronze_record_counts(landed).collect()}
    assert counts == {"landing/a.json": len(DOC_A), "landing/empty.json": None}


def test_exports_are_reconciled_with_their_loads(spark):
    at = [datetime(2026, 3, 29, h) for h in range(5)]
    listing = spark.createDataFrame(
        [(n, 1, at[2]) for n in ("EV_population.JSON", "ev_population_2.json", "evXpopulation.json", "old.csv", "bad")],
        "file_name string, size_bytes bigint, last_modified timestamp_ntz")
    docs = spark.createDataFrame(
        [("EV_population.JSON", at[4], "m"), ("EV_population.JSON", at[0], None), ("gone", at[1], "m"),
         ("bad", at[3], None), ("bad", at[3], None)], "file_name string, load_timestamp timestamp_ntz, meta string")
    got = landing.landing_reconciliation(listing, docs).select("file_name", "status", "loads", "delay_seconds")
    assert rows_of(got.collect()) == rows_of([
        ("EV_population.JSON", "LOADED AGAIN", 2, -7200.0), ("ev_population_2.json", "NOT LOADED", 0, None),
        ("gone", "NOT LISTED", 1, None), ("bad", "UNREADABLE", 2, 3600.0)])


def test_stored_documents_are_read_a_few_at_a_time(spark, scratch):
    # Thirty made-up documents of 1 MB; a reader holds a whole row group of them.
    values = F.transform(F.sequence(F.lit(1), F.lit(15000)), lambda i: F.sha2(F.concat(F.col("id").cast("string"), i), 256))
    documents = spark.range(0, 30, 1, 1).select(F.parse_json(F.to_json(values)).alias("raw_data"))
    assert write_counted(documents, f"{scratch}/counted") == 30
    landing.append_bronze(documents, f"{scratch}/appended")
    for folder in ("counted", "appended"):
        files = ds.dataset(f"{scratch}/{folder}").get_fragments()
        sizes = [group.total_byte_size for file in files for group in file.row_groups]
        assert len(sizes) > 1 and max(sizes) < 12e6


def test_documents_that_compress_well_are_read_a_few_at_a_time(spark, scratch):
    # Sixty made-up documents of 1 MB, which take far less on disk.
    values = F.transform(F.sequence(F.lit(1), F.lit(60000)), lambda i: F.concat(F.lit("utility "), F.hash("id", i) % 1000))
    documents = spark.range(0, 60, 1, 1).select(F.parse_json(F.to_json(values)).alias("raw_data"))
    assert write_counted(documents, f"{scratch}/documents") == 60
    files = ds.dataset(f"{scratch}/documents").get_fragments()
    assert max(group.num_rows for file in files for group in file.row_groups) <= 4
