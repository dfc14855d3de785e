"""Run-time stamps as TIMESTAMP_NTZ literals."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_time() -> datetime:
    """The current UTC wall-clock time, without a zone, to the microsecond."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def ntz(value: datetime | str | Column | None) -> Column:
    """A TIMESTAMP_NTZ literal that keeps the given wall-clock time whatever the session zone; a column stays as it is."""
    if isinstance(value, Column):
        return value
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def ntz_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' when the time has a fraction of a second."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))
