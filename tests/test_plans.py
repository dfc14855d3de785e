"""Plan checks: no Python evaluation, dedup limited before its shuffle, filters pushed down."""

from regstar.plans import jobs
from regstar.plans.batch import Pipeline
from regstar.sources import bronze
from tests.helpers import plan_of


def test_stage_dedup_limits_groups_before_the_shuffle(spark, data_dir):
    plan = plan_of(Pipeline.from_folder(spark, f"{data_dir}/sf0.001").stage, "simple")
    assert plan.count("WindowGroupLimit") >= 2
    assert "Partial" in plan and "Final" in plan


def test_no_python_evaluation_in_the_gold_plans(spark, data_dir):
    p = Pipeline.from_folder(spark, f"{data_dir}/sf0.001")
    for df in [p.stage, p.rejected, p.fact, p.mart("agg_market_share"), p.mart("agg_model_trends")]:
        plan = plan_of(df, "simple")
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_marts_need_no_surrogate_keys_and_leave_no_cache(spark, data_dir):
    # Numbering rows would broadcast the offsets of its ranges and rank rows within them.
    plan = plan_of(jobs.agg_market_share(spark, f"{data_dir}/sf0.001"), "simple")
    assert "__key_range" not in plan and "_key#" not in plan and "InMemoryTableScan" not in plan


def test_position_filter_and_columns_reach_the_scan(spark, data_dir):
    p = Pipeline.from_folder(spark, f"{data_dir}/sf0.001")
    plan = plan_of(bronze.peek_fields(p.flat, 0))
    assert "EqualTo(record_index,0)" in plan
    assert "ReadSchema: struct<file_name:string,load_timestamp:timestamp_ntz,meta:" in plan \
        or "ReadSchema: struct<file_name:string,load_timestamp" in plan


def test_results_ignore_partitioning(spark, data_dir):
    from tests.helpers import rows_of
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            p = Pipeline.from_folder(spark, f"{data_dir}/odd")
            results.append([rows_of(p.dim_geography.collect()),
                            rows_of(p.mart("agg_model_trends").collect()),
                            rows_of(p.master_make_model.drop("created_at").collect())])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
