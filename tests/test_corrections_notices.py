"""Corrections by VIN prefix, recall lookups, overlap summaries and answers in bulk."""

import re

import pytest
from pyspark.sql import functions as F

from regstar.operators import recalls, routing, vin_repair
from tests.helpers import plan_of, rows_of

STAGE = ("dol_vehicle_id string, vin_partial string, make string, model string, model_year bigint, ev_type_full string, "
         "county string, city string, state_code string, zip_code string")


@pytest.fixture(scope="module")
def stage(spark):
    rows = [("1", "AAA", "TESLA", "M3", 2020, "BEV"), ("2", "AAA", "TESLA", "UNKNOWN", 2020, None),
            ("3", "AAA", "KIA", "M3", None, "BEV"), ("4", "AAA", "TESLA", "MY", 2021, ""),
            ("5", "BBB", "KIA", "EV6", 2022, "BEV"), ("6", "BBB", "FORD", "EV6", 2022, "BEV"),
            ("7", "", "KIA", "X", 2022, "BEV"), ("8", None, "KIA", None, 2022, "BEV"), ("9", " ccc ", "KIA", "X", 2022, "BEV")]
    return spark.createDataFrame([(*r, "King", "Y", "WA", "98") for r in rows], STAGE)


def test_only_clear_majorities_correct_a_field(stage):
    usual = vin_repair.usual_values(stage)
    found = vin_repair.vin_corrections(stage, usual).collect()
    assert rows_of(found) == rows_of([
        ("3", "make", "KIA", "TESLA", 3), ("2", "model", "UNKNOWN", "M3", 2), ("4", "model", "MY", "M3", 2),
        ("3", "model_year", None, "2020", 2), ("4", "model_year", "2021", "2020", 2),
        ("2", "ev_type_full", None, "BEV", 2), ("4", "ev_type_full", "", "BEV", 2)])
    repaired = vin_repair.repaired_stage(stage, usual)
    assert repaired.schema == stage.schema and repaired.count() == stage.count()
    assert vin_repair.vin_corrections(repaired, vin_repair.usual_values(repaired)).count() == 0


def test_recall_lookups_read_few_files(spark, scratch, stage):
    many = spark.range(20_000).select(
        *[(F.concat(F.lit("V"), F.col("id") % 4000) if c == "vin_partial" else F.lit("1")).cast(t).alias(c)
          for c, t in stage.dtypes])
    recalls.store_register(stage.unionByName(many), scratch)
    partner = spark.createDataFrame(
        [("aaa", "R"), ("AAA ", "R"), ("CCC", "R"), ("CC", "R"), ("", "R"), (" ", "R"), ("BBB", "r"), ("BBB", None)],
        "vin_partial string, campaign_id string")
    listed = recalls.recall_list(partner, "R")
    found = recalls.recalled_vehicles(spark, scratch, listed)
    assert sorted(r["dol_vehicle_id"] for r in found.collect()) == ["1", "2", "3", "4", "9"]
    assert [r[0] for r in recalls.prefixes_without_vehicles(spark, scratch, listed).collect()] == ["CC"]
    needed = recalls._needed(spark, scratch, listed)
    assert re.search(r"PartitionFilters: \[.*bucket#\d+ IN", plan_of(needed))
    files = needed.select(F.input_file_name()).distinct().count()
    assert 0 < files <= 0.05 * len(spark.read.parquet(scratch).inputFiles())


def test_every_question_is_answered(spark):
    questions = spark.createDataFrame([(1, "tesla brand?"), (2, None), (3, "TESLA brand"), (4, "clean fuel incentive")],
                                      "question_id bigint, question string")
    answers = {"tesla_market_share": spark.sql("select 'T' as a, 12.5D as b, true as c union all select null, -0.004D, false"),
               "total_overview": spark.sql("select 7L as n"), "cafv_eligibility": spark.sql("select 1 as n where false")}
    share = [["T", "12.50", "true"], [None, "0.00", "false"]]
    found = routing.answer_questions(questions, answers).collect()
    assert rows_of(found) == rows_of([
        *[(k, "tesla_market_share", row) for k in (1, 3) for row in share], (2, "total_overview", ["7"]),
        (4, "cafv_eligibility", None)])
