"""Access to positional export records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slot(record: Column | str, index: int) -> Column:
    """0-based element of a positional record; NULL past its end or in a NULL record."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.get(rec, index)
