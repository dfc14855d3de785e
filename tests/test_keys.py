"""Generated keys: the distributed numbering equals a global row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from regstar.functions.keys import ascending_nulls_last, number_rows
from tests.helpers import rows_of


def test_number_rows_matches_row_number(spark):
    # Made-up keys with NULLs and many duplicates before the distinct.
    rows = [(None if i % 17 == 0 else f"k{(i * 7919) % 503:04d}", None if i % 5 == 0 else i % 11)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "a string, b int").distinct().repartition(7)
    order = ascending_nulls_last(["a", "b"])
    got = number_rows(df, ["a", "b"], "key", partitions=5)
    want = df.withColumn("key", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert rows_of(got.collect()) == rows_of(want.collect())
    keys = [r["key"] for r in got.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "a string")
    assert number_rows(df, ["a"], "key").count() == 0


def test_keys_do_not_depend_on_a_reused_exchange(spark):
    df = spark.range(400_000).select((F.col("id") * 7919 % 400_009).alias("a")).repartition(8)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        row = number_rows(df, ["a"], "key").agg(F.countDistinct("key"), F.min("key"), F.max("key")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(row) == (400_000, 1, 400_000)
