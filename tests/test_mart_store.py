"""Marts kept by changes equal marts built anew after every arrival."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from regstar.functions.text import row_text
from regstar.plans.batch import MART_NAMES, Pipeline
from regstar.plans.mart_store import MartStore, differences
from tests.helpers import flat_frame, vehicle


def rebuilt(spark, flat):
    """Every mart row of a full build, as (name, text columns)."""
    p = Pipeline(flat, flat=flat)
    found = Counter()
    for name in MART_NAMES:
        mart = p.mart(name)
        found.update((name, tuple(r[0])) for r in mart.select(row_text(mart)).collect())
    return found


def test_changes_add_up_to_a_full_build(spark, scratch):
    cars = [vehicle(s21=str(k), s14="TESLA" if k % 3 else "KIA", s13=str(2015 + k % 4), s9="King" if k % 2 else "Clark")
            for k in range(24)]
    arrivals = [
        flat_frame(spark, cars[:16], "a.json", datetime(2026, 3, 1)),
        # A better record of vehicle 9 (lower position), an invalid one of vehicle 12 that hides it, new
        # vehicles, and another spelling of a model, which repeats the fact rows of older vehicles.
        flat_frame(spark, [vehicle(s21="9", s13="2022", s9="Yakima"), vehicle(s21="12", s8=None), *cars[14:20],
                           vehicle(s21="50", s15="Model 3")], "b.json", datetime(2026, 4, 1)),
        flat_frame(spark, cars[:16], "a.json", datetime(2026, 5, 1)),  # loaded again: nothing changes
        flat_frame(spark, [], "none.json"),
        flat_frame(spark, [vehicle(s21="9", s13="2023"), *cars[20:]], "0.json", datetime(2026, 2, 1))]
    store, so_far, marts = MartStore(spark, scratch), None, Counter()
    for k, flat in enumerate(arrivals, 1):
        assert store.apply(str(k), flat) and not store.apply(str(k), flat)
        so_far = flat if so_far is None else so_far.unionByName(flat)
        changes = [(r["change"], (r["mart_name"], tuple(r["mart_row"])))
                   for r in store.changes().where(F.col("arrival") == k).collect()]
        assert not {row for c, row in changes if c == "INSERT"} & {row for c, row in changes if c == "DELETE"}
        marts.update(row for change, row in changes if change == "INSERT")
        marts.subtract(row for change, row in changes if change == "DELETE")
        assert min(marts.values(), default=0) >= 0
        marts = +marts
        assert marts == rebuilt(spark, so_far), f"after arrival {k}"
        assert bool(changes) == (k not in (3, 4))
    assert Counter((r["mart_name"], tuple(r["mart_row"])) for r in store.rows().collect()) == marts


@pytest.mark.parametrize("before, after, expected", [
    (["a", "a", "b"], ["a", "b", "c"], [("DELETE", "a"), ("INSERT", "c")]), (None, ["a", "a"], [("INSERT", "a")] * 2),
    (["a"], [], [("DELETE", "a")])])
def test_repeated_rows_keep_their_number(spark, before, after, expected):
    def frame(rows):
        return spark.createDataFrame([("m", [r]) for r in rows], "mart_name string, mart_row array<string>")

    found = differences(before and frame(before), frame(after)).collect()
    assert sorted((r["change"], r["mart_row"][0]) for r in found) == expected
