"""Removal of published versions, and the landing folder whose files are archived."""

import json
import os
from datetime import datetime

import pytest

from regstar.plans.retention import Publisher
from regstar.streaming.archiving import ArchivingLoader


def test_only_versions_without_readers_go(spark, scratch):
    publisher = Publisher(spark, scratch)
    days = [datetime(2026, 1, 1), datetime(2026, 2, 1), datetime(2026, 3, 1), datetime(2026, 3, 20)]
    for k, day in enumerate(days, 1):
        assert publisher.publish({"a": spark.range(k), "b": spark.range(0)}, day) == k
    now = datetime(2026, 3, 31)
    reader = publisher.open(3)["a"]
    assert publisher.expired(now) == [1, 2]
    assert Publisher(spark, scratch).clean_up(now) == [], "versions of another process stay"
    assert publisher.clean_up(now) == [1, 2] and publisher.clean_up(now) == []
    rows = {(r["version"], r["table_name"]): r for r in publisher.report().collect()}
    assert {v: rows[v, "a"]["removed"] for v in range(1, 5)} == {1: True, 2: True, 3: False, 4: False}
    assert rows[4, "a"]["replaced_at"] is None and rows[3, "b"]["replaced_at"] == days[3]
    assert reader.count() == 3 and publisher.open()["a"].count() == rows[4, "a"]["row_count"] == 4
    assert publisher.clean_up(datetime(2036, 1, 1)) == [3] and publisher.open()["a"].count() == 4


def test_tables_of_ended_runs_go(spark, scratch):
    publisher = Publisher(spark, scratch)
    with publisher.run() as done:
        spark.range(1).write.parquet(f"{done}/x")
    with pytest.raises(ValueError):
        with publisher.run() as broken:
            spark.range(1).write.parquet(f"{broken}/x")
            raise ValueError("made up: the run breaks off")
    with publisher.run() as going_on:
        spark.range(1).write.parquet(f"{going_on}/x")
        publisher.clean_up(datetime(2026, 1, 1))
        assert [os.path.exists(f) for f in (done, broken, going_on)] == [False, False, True]


def _land(folder, name, records):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        json.dump(records and {"meta": None, "data": [["x"]] * records}, file)


def _contents(folder):
    return sorted(open(os.path.join(at, name)).read() for at, _, names in os.walk(folder) for name in names
                  if not name.endswith(".crc"))


def test_files_are_loaded_once_and_archived(spark, scratch, monkeypatch):
    land, archive = f"{scratch}/landing", f"{scratch}/archive"
    loader = ArchivingLoader(spark, land, f"{scratch}/work", archive)
    assert loader.load() == 0
    _land(land, "x/a b.json", 2)
    _land(land, "b.json", None)
    _land(land, "_tmp/c.json", 9)
    assert loader.load() == 2
    _land(land, "x/a b.json", 3)  # delivered again under the same name
    move = loader._move

    def stop_before_archiving(source, target):
        if target.startswith(archive):
            raise KeyboardInterrupt
        move(source, target)

    monkeypatch.setattr(loader, "_move", stop_before_archiving)
    with pytest.raises(KeyboardInterrupt):
        loader.load()
    _land(land, "d.json", 1)
    again = ArchivingLoader(spark, land, f"{scratch}/work", archive)
    again.run(interval=0, triggers=2)
    rows = sorted(map(tuple, again.deliveries().collect()))
    assert rows == [("b.json", 1, None), ("d.json", 1, 1), ("x/a b.json", 1, 2), ("x/a b.json", 2, 3)]
    assert _contents(land) == [json.dumps({"meta": None, "data": [["x"]] * 9})]
    assert _contents(archive) == sorted(["null", *(json.dumps({"meta": None, "data": [["x"]] * n}) for n in (1, 2, 3))])


def test_a_malformed_file_is_neither_loaded_nor_archived(spark, scratch):
    _land(f"{scratch}/landing", "a.json", 1)
    with open(f"{scratch}/landing/cut.json", "w") as file:
        file.write('{"meta"')  # made up: breaks off
    loader = ArchivingLoader(spark, f"{scratch}/landing", f"{scratch}/work", f"{scratch}/archive")
    with pytest.raises(Exception, match="malformed document cut.json"):
        loader.load()
    assert loader.tables.read("documents") is None and not os.path.exists(f"{scratch}/archive")
