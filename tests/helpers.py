"""Shared test helpers: small record frames and order-free comparison."""

from __future__ import annotations

import contextlib
import io
import math
from datetime import datetime

from pyspark.sql import SparkSession

RECORD_LEN = 28
LOADED = datetime(2023, 9, 1)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def record(**slots) -> list:
    """A 28-slot positional record with the given slots set (keys are s<index>)."""
    rec = [None] * RECORD_LEN
    for k, v in slots.items():
        rec[int(k[1:])] = v
    return rec


# A complete, valid record; tests change single slots of it.
DEFAULT = dict(s8="aaa0000001", s9="King", s10="Seattle", s11="WA", s12="98101", s13="2020",
               s14="TESLA", s15="MODEL 3", s16="Battery Electric Vehicle (BEV)", s17="Eligible",
               s18="200", s19="0", s20="43", s21="1", s22="POINT (-122.3 47.6)",
               s23="UTILITY A", s24="53000000001")


def vehicle(**changes) -> list:
    slots = dict(DEFAULT)
    slots.update(changes)
    return record(**slots)


def flat_frame(spark: SparkSession, records: list, file_name: str = "registrations.json",
               loaded: datetime = LOADED):
    """Flattened records (file_name, load_timestamp, record_index, record), index = position."""
    from regstar.functions.times import ntz

    rows = [(file_name, i, r) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "file_name string, record_index bigint, record array<string>")
    return df.select("file_name", ntz(loaded).alias("load_timestamp"), "record_index", "record")


def plan_of(df, mode: str = "formatted") -> str:
    """What ``explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
