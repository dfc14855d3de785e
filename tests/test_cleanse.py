"""Cleansing, dedup and quarantine on hand-written records."""

from datetime import datetime

from pyspark.sql import functions as F

from regstar.functions.numbers import parse_double, parse_long, pct
from regstar.functions.text import title_case
from regstar.operators import cleanse
from tests.helpers import flat_frame, vehicle

NOW = datetime(2023, 9, 1)

# Made-up registrations: indexes and ids chosen to exercise each rule.
CASES = [
    vehicle(),                                                    # 0: kept
    vehicle(s13="2021"),                                          # 1: duplicate of id 1
    vehicle(s21="2", s13="2022"),                                 # 2: kept
    vehicle(s21="3", s13="2022", s18="0", s24="53000000002"),     # 3: kept, range unknown
    vehicle(s21="4", s13="2022", s15=" none ", s22="None", s23=""),  # 4: model UNKNOWN
    vehicle(s21="5", s13="2022", s16="Plug-in Hybrid Electric Vehicle (PHEV)", s14="FORD",
            s8="bbb0000001", s11="CA", s9="Orange"),              # 5: out of state
    vehicle(s21=None, s8=None),                                   # 6: NULL id
    vehicle(s21="6", s8=None),                                    # 7: NULL VIN
    vehicle(s21="6"),                                             # 8: loses to invalid 7
    vehicle(s21="7", s16=None),                                   # 9: NULL type
]


def test_stage_rows_and_fields(spark):
    flat = flat_frame(spark, CASES)
    stage = {r["dol_vehicle_id"]: r for r in cleanse.bronze_to_stage(flat, NOW).collect()}
    assert sorted(stage) == ["1", "2", "3", "4", "5"]
    assert stage["1"]["model_year"] == 2020
    assert stage["1"]["vehicle_longitude"] == -122.3 and stage["1"]["vehicle_latitude"] == 47.6
    assert stage["3"]["electric_range_miles"] == 0 and stage["3"]["is_range_unknown"]
    assert stage["4"]["model"] == "UNKNOWN"
    assert stage["4"]["vehicle_longitude"] is None and stage["4"]["electric_utility"] is None
    assert stage["5"]["is_wa_record"] is False and stage["5"]["state_code"] == "CA"
    assert stage["1"]["vin_partial"] == "AAA0000001"
    assert stage["1"]["silver_load_ts"] == NOW


def test_rejections_and_summary(spark):
    flat = flat_frame(spark, CASES)
    rejected = cleanse.rejected_records(flat, NOW)
    reasons = sorted(r["rejection_reason"] for r in rejected.collect())
    assert reasons == ["NULL DOL_VEHICLE_ID", "NULL EV_TYPE", "NULL VIN"]
    stage = cleanse.bronze_to_stage(flat, NOW)
    s = cleanse.cleanse_summary(stage, rejected, NOW, NOW).first()
    assert (s["rows_inserted"], s["rows_rejected"], s["wa_records"], s["non_wa_records"],
            s["range_unknown"], s["msrp_unknown"]) == (5, 3, 4, 1, 1, 5)
    acc = cleanse.stage_row_accounting(flat).first()
    assert acc["balanced"] and acc["input_records"] == 10 and acc["valid_losers"] == 2
    assert acc["lost_to_invalid_winner"] == 1


def test_duplicate_report(spark):
    flat = flat_frame(spark, CASES)
    rep = {r["dol_vehicle_id"]: r for r in cleanse.duplicate_vehicle_report(flat).collect()}
    assert sorted(rep) == ["1", "6"]
    assert rep["1"]["kept_index"] == 0 and rep["1"]["winner_valid"] and rep["1"]["lost_valid"] == 1
    assert rep["6"]["kept_index"] == 7 and not rep["6"]["winner_valid"] and rep["6"]["lost_valid"] == 1


def test_dedup_prefers_lower_index_then_earlier_load(spark):
    early = flat_frame(spark, [vehicle(s13="2001"), vehicle(s21="9", s13="2002")], "b.json",
                       datetime(2023, 1, 1))
    late = flat_frame(spark, [vehicle(s13="2003")], "a.json", datetime(2023, 2, 1))
    stage = cleanse.bronze_to_stage(early.unionByName(late), NOW)
    years = {r["dol_vehicle_id"]: r["model_year"] for r in stage.collect()}
    assert years == {"1": 2001, "9": 2002}


def test_short_and_null_records(spark):
    flat = flat_frame(spark, [["a"] * 10, None, vehicle(s21="8")[:23]])
    reasons = sorted(r["rejection_reason"] for r in cleanse.rejected_records(flat, NOW).collect())
    assert reasons == ["NULL DOL_VEHICLE_ID", "NULL DOL_VEHICLE_ID"]
    stage = cleanse.bronze_to_stage(flat, NOW).collect()
    assert len(stage) == 1 and stage[0]["vehicle_longitude"] == -122.3
    assert stage[0]["electric_utility"] is None


def test_text_and_number_rules(spark):
    df = spark.createDataFrame(
        [("SEDRO-WOOLLEY", "2021.0", "12.5", "N/A"), ("mcallister", "n/a", "-12.5", "1d"),
         ("  king  ", "", "220.0", "NaN"), ("seatac", None, "-5", " 30000 ")],
        "t string, y string, r string, m string")
    out = df.select(title_case(F.trim("t")).alias("t"), parse_long(F.col("y")).alias("y"),
                    parse_long(F.col("r")).alias("r"), parse_double(F.col("m")).alias("m")).collect()
    assert [tuple(r) for r in out] == [("Sedro-Woolley", 2021, 13, None), ("Mcallister", None, -13, None),
                                       ("King", None, 220, None), ("Seatac", None, -5, 30000.0)]


def test_pct_rounds_half_away_from_zero_exactly(spark):
    rows = [(23, 160), (1, 8), (-1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 4), (1, None)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [14.38, 12.5, -12.5, 33.33, 66.67, 0.0, None, None, None]


def test_coordinates_follow_the_point_rule(spark):
    flat = flat_frame(spark, [vehicle(s22="POINT (-122.3 47.6)"), vehicle(s22="POINT(-122.3 47.6)"),
                              vehicle(s22="None"), vehicle(s22=None), vehicle(s22="POINT (x 1)")])
    got = [(r["vehicle_longitude"], r["vehicle_latitude"])
           for r in cleanse.extract_coordinates(flat).orderBy("record_index").collect()]
    assert got == [(-122.3, 47.6), (None, 47.6), (None, None), (None, None), (None, 1.0)]


def test_fingerprint_uses_raw_slots(spark):
    import hashlib
    rec = vehicle(s8=" aaa ", s12=None)
    got = cleanse.row_fingerprint(flat_frame(spark, [rec])).first()["bronze_row_hash"]
    text = "|".join("" if rec[i] is None else rec[i] for i in (21, 8, 14, 15, 13, 16, 18, 12))
    assert got == hashlib.sha256(text.encode()).hexdigest()
