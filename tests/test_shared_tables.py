"""Tables with several writers: nothing is lost, repeated or half seen."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from regstar.plans import shared_tables
from regstar.plans.loading import load_documents, load_log
from regstar.plans.shared_tables import SharedTables
from tests.helpers import vehicle


def test_a_file_is_created_once(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        made = list(pool.map(lambda k: shared_tables.create_new(spark, f"{scratch}/new/0.json", str(k)), range(16)))
    assert made.count(True) == 1
    assert open(f"{scratch}/new/0.json").read() == str(made.index(True))


def test_writers_at_the_same_time_lose_and_repeat_nothing(spark, scratch):
    def write(k):
        tables = SharedTables(spark, scratch)  # each writer with its own view of the tables
        for part in range(3):
            for _ in range(2):  # the second attempt under the same key adds nothing
                tables.append(f"{k}-{part}", {"a": spark.range(k), "b": spark.range(2).where("id > 5")}, {"by": k})

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(1, 5)))
    tables = SharedTables(spark, scratch)
    assert [c.version for c in tables.commits()] == list(range(12))
    numbered = sorted(r[0] for r in tables.read("a").select(F.col("id") + F.col("before")).collect())
    assert numbered == list(range(30))
    assert tables.read("b").count() == 0 and tables.read("c") is None


def test_uncommitted_and_outdated_rows_stay_hidden(spark, scratch):
    tables, other = SharedTables(spark, scratch), SharedTables(spark, scratch)
    staged = tables.stage({"a": spark.range(3)})
    assert tables.read("a") is None and tables.read("a", staged).count() == 3
    other.append("other", {"a": spark.range(1)})
    assert not tables.commit("mine", staged, after=0), "another writer came first"
    assert tables.read("a").count() == 1


def test_documents_and_their_audit_rows_appear_together(spark, scratch):
    docs = spark.sql("""select * from values
        ('a', timestamp_ntz '2026-03-01 00:00:00', named_struct('view', named_struct('name', 'n'))),
        ('a', timestamp_ntz '2026-03-01 00:00:00', named_struct('view', named_struct('name', 'n'))),
        ('b', timestamp_ntz '2026-03-02 00:00:00', null) as t(file_name, load_timestamp, meta)""")
    records = spark.createDataFrame([("a", 0, vehicle()), ("a", 1, vehicle(s21="2"))],
                                    "file_name string, record_index bigint, record array<string>")
    tables = SharedTables(spark, scratch)
    assert load_documents(tables, "1", docs, records, 1) and not load_documents(tables, "1", docs, records, 1)
    assert load_documents(tables, "2", docs.where("file_name = 'a'").distinct(), records, 2)
    rows = load_log(tables).orderBy("audit_id").collect()
    assert [r["audit_id"] for r in rows] == [1, 2, 3, 4]
    assert [(r["loader"], r["file_name"], r["records_loaded"]) for r in rows] == [
        (1, "a", 2), (1, "a", 2), (1, "b", None), (2, "a", 2)]
    assert tables.read("documents").count() == 4 and tables.read("records").count() == 6
