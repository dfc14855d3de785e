"""Question routing and partner overlap against brute-force versions."""

from regstar.domain import INTENT_KEYWORDS
from regstar.operators import routing


def _brute_route(text):
    if not text:
        return "total_overview", 0
    low = text.lower()
    best, best_score = "total_overview", 0
    for name, kws in INTENT_KEYWORDS:
        score = sum(1 for k in kws if k in low)
        if score > best_score:
            best, best_score = name, score
    return best, best_score


def test_route_examples_and_brute_force(spark, data_dir):
    # Made-up questions, including empty, NULL and non-English text.
    texts = ["trending", "Which vehicle models are trending?", "county", "hello", "", None,
             "TESLA vs other brands", "  Where   are   most   EVs   registered?  ",
             "電気自動車の登録数は？", "How many BEV and PHEV, total?"]
    df = spark.createDataFrame(list(enumerate(texts)), "question_id long, question string")
    got = {r["question_id"]: (r["intent"], r["score"]) for r in routing.route_questions(df).collect()}
    assert got[0] == ("yoy_growth", 1)
    assert got[1][0] == "trending_models"
    assert got[2][0] == "regional_adoption"
    assert got[3] == ("total_overview", 0)
    for i, t in enumerate(texts):
        assert got[i] == _brute_route(t)
    chat = spark.read.parquet(f"{data_dir}/odd/chat_questions.parquet")
    for r in routing.route_questions(chat).join(chat, "question_id").collect():
        assert (r["intent"], r["score"]) == _brute_route(r["question"])


def _stage(spark):
    # Made-up stage rows: a hot VIN prefix, a NULL county and an unmatched state.
    rows = [("1", "AAA", 2020, "M3", "WA", "King"), ("2", "AAA", 2020, "M3", "WA", "King"),
            ("3", "AAA", 2021, "MY", "WA", "Pierce"), ("4", "BBB", 2021, "MY", "WA", None),
            ("5", "CCC", None, "X", "OR", "Multnomah"), ("6", "aaa", 2020, "M3", "WA", "King")]
    return spark.createDataFrame(rows, "dol_vehicle_id string, vin_partial string, model_year long, "
                                       "model string, state_code string, county string")


def _geo(spark):
    rows = [("WA", "King", "Western WA (Metro)"), ("WA", "King", "Western WA (Metro)"),
            ("WA", "Pierce", "Western WA (Metro)")]
    return spark.createDataFrame(rows, "state_code string, county string, region_group string")


def _partner(spark):
    rows = [("AAA", None, "TESLA"), ("AAA", "c", "TESLA"), ("BBB", None, None), ("CCC", None, None),
            ("ZZZ", None, None)]
    return spark.createDataFrame(rows, "vin_partial string, campaign_id string, partner_make string")


def test_partner_list_constraints_and_quarantine(spark, scratch):
    from regstar.sources import partners
    # Made-up partner rows: a long VIN, a NULL VIN, an overlong campaign and repeats.
    rows = [("AAA", "c1", "TESLA"), ("AAA", "c1", "TESLA"), ("ABCDEFGHIJK", None, None),
            (None, None, None), ("BBB", "x" * 51, None), ("CCC", None, "y" * 50)]
    df = spark.createDataFrame(rows, "vin_partial string, campaign_id string, partner_make string")
    accepted, rejected = partners.split_partner_list(df)
    assert sorted(r["vin_partial"] for r in accepted.collect()) == ["AAA", "AAA", "CCC"]
    assert sorted(r["rejection_reason"] for r in rejected.collect()) == \
        ["NULL VIN_PARTIAL", "TEXT TOO LONG", "VIN_PARTIAL TOO LONG"]
    partners.write_partner_list(df, f"{scratch}/partner", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/partner").count() == 3
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3


def test_summary_object_is_one_json_row(spark):
    import json
    from datetime import datetime
    from regstar.operators import cleanse
    from tests.helpers import flat_frame, vehicle
    now = datetime(2023, 9, 1)
    flat = flat_frame(spark, [vehicle(), vehicle(s21="2", s8=None)])
    summary = cleanse.cleanse_summary(cleanse.bronze_to_stage(flat, now),
                                      cleanse.rejected_records(flat, now), now, now)
    obj = json.loads(cleanse.summary_object(summary).first()["summary"])
    assert obj["rows_inserted"] == 1 and obj["rows_rejected"] == 1 and obj["status"] == "SUCCESS"
