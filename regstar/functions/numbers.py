"""Number parsing and exact percentages.

All arithmetic stays in JVM expressions. Percentages are computed in integer
arithmetic so that rounding is exact (half away from zero) whatever the counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text: optional sign, digits with an optional fraction, optional exponent,
# surrounding white space allowed. Rejects 'NaN', 'Infinity' and '1d', which a
# plain cast to double would accept.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_long(text: Column) -> Column:
    """Numeric text rounded half away from zero to a long, else NULL ('2021.0' -> 2021)."""
    return _try_cast(_try_cast(text, "decimal(38,0)"), "bigint")


def parse_double(text: Column) -> Column:
    """Numeric text as a double, else NULL."""
    return F.when(text.rlike(NUMERIC_TEXT), _try_cast(text, "double"))


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def _idiv(num: Column, den: Column) -> Column:
    return F.call_function("div", num, den)


def round_half_away(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den rounded half away from zero to ``scale`` places, exactly, as a double.

    Integer inputs only. NULL when den is 0 or NULL. Uses
    sign(n) * floor((2 * 10^s * |n| + d) / (2d)) / 10^s with d > 0.
    """
    num = num.cast("bigint")
    den = den.cast("bigint")
    factor = 10 ** scale
    sign = F.when(den < 0, -1).otherwise(1) * F.when(num < 0, -1).otherwise(1)
    d = F.abs(den)
    units = _idiv(F.abs(num) * (2 * factor) + d, d * 2)
    return F.when(den != 0, (sign * units).cast("double") / F.lit(float(factor)))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den rounded half away from zero to 2 places; NULL when den is 0 or NULL."""
    return round_half_away(num.cast("bigint") * 100, den)
