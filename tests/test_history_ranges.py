"""Vehicle histories, follow-up questions and range estimates."""

from datetime import datetime

from pyspark.sql import functions as F

from regstar.operators import ranges
from regstar.operators.history import vehicle_history
from regstar.operators.routing import question_followups
from regstar.plans.batch import Pipeline
from tests.helpers import flat_frame, rows_of, vehicle

DAYS = [datetime(2026, 3, day) for day in range(1, 6)]


def test_each_change_starts_a_version(spark):
    # Made-up loads: a move away, an unchanged record, a second copy that doesn't count, a move back.
    loads = [[vehicle()], [vehicle(s10="Kent"), vehicle(s10="Other")], [vehicle(s10="Kent")], [], [vehicle()]]
    flat = flat_frame(spark, loads[0], loaded=DAYS[0])
    for day, records in zip(DAYS[1:], loads[1:]):
        flat = flat.unionByName(flat_frame(spark, records, loaded=day))
    got = vehicle_history(flat).select("version", "valid_from", "valid_to", "is_current", "city")
    assert rows_of(got.collect()) == rows_of([
        (1, DAYS[0], DAYS[1], False, "Seattle"), (2, DAYS[1], DAYS[4], False, "Kent"),
        (3, DAYS[4], None, True, "Seattle")])


def test_followups_cross_midnight(spark):
    rows = [(1, DAYS[0], "a", "yoy growth"), (2, DAYS[0], "a", "which county"), (3, DAYS[2], "a", "yoy growth"),
            (4, DAYS[3], "b", "yoy growth"), (5, DAYS[4], "b", "tesla"), (6, DAYS[4], None, "tesla")]
    asked = spark.createDataFrame(rows, "question_id bigint, asked_at timestamp_ntz, session_id string, question string")
    assert rows_of(question_followups(asked).collect()) == rows_of([
        ("yoy_growth", "regional_adoption", 1, 1, 50.0, True), ("regional_adoption", "yoy_growth", 1, 1, 100.0, True),
        ("yoy_growth", "tesla_market_share", 1, 1, 50.0, False)])


def test_estimates_halve_the_error_of_guessing_by_type(spark, data_dir):
    stage = Pipeline.from_folder(spark, f"{data_dir}/sf0.01").stage.cache()
    got = ranges.estimate_unknown_range(stage).cache()
    known = F.coalesce(F.col("electric_range_miles") > 0, F.lit(False))
    assert got.count() == stage.where(~known | ranges.is_held_out()).count()
    assert got.where("estimated_range IS NULL OR estimated_range <= 0").count() == 0
    guess = stage.where(known & ~ranges.is_held_out()).groupBy("ev_type_full").agg(
        F.avg("electric_range_miles").alias("guess"))
    error = (got.where("held_out").join(stage.select("dol_vehicle_id", "ev_type_full"), "dol_vehicle_id")
                .join(guess, "ev_type_full").agg(F.avg(F.abs(F.col("estimated_range") - F.col("actual_range"))),
                                                 F.avg(F.abs(F.col("guess") - F.col("actual_range")))).first())
    assert error[0] <= error[1] / 2
    got.unpersist()
    stage.unpersist()


def test_a_vehicle_unlike_all_others_still_gets_an_estimate(spark):
    rows = [("x", None, None, "NEW", "NEW", None)]
    stage = spark.createDataFrame(rows, "dol_vehicle_id string, electric_range_miles bigint, ev_type_full string,"
                                        "make string, model string, model_year bigint")
    assert ranges.estimate_unknown_range(stage).first()["estimated_range"] > 0
