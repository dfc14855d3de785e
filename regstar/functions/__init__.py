"""Column-expression helpers built only from built-in Spark functions."""

from regstar.functions.numbers import parse_double, parse_long, pct, round_half_away
from regstar.functions.text import blank_to_null, title_case
from regstar.functions.records import slot

__all__ = [
    "blank_to_null",
    "parse_double",
    "parse_long",
    "pct",
    "round_half_away",
    "slot",
    "title_case",
]
