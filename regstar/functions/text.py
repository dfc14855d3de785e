"""Text standardization expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstar.domain import TITLE_WORD_BREAKS

_WORD_START = r"(?<=[\s" + re.escape(TITLE_WORD_BREAKS) + r"])"


def title_case(text: Column, word_breaks: str = TITLE_WORD_BREAKS) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    A word starts at the beginning of the text or after white space or one of
    ``word_breaks``, so 'SEDRO-WOOLLEY' becomes 'Sedro-Woolley' and
    'McALLISTER' becomes 'Mcallister'. The text is split after every break
    character with a look-behind, each piece gets its first character upper-cased,
    and the pieces are joined back.
    """
    pattern = _WORD_START if word_breaks == TITLE_WORD_BREAKS else (
        r"(?<=[\s" + re.escape(word_breaks) + r"])")
    pieces = F.split(F.lower(text), pattern)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                    F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def blank_to_null(text: Column, *sentinels: str) -> Column:
    """NULL where ``text`` equals any of ``sentinels``."""
    cond = None
    for s in sentinels:
        cond = (text == s) if cond is None else (cond | (text == s))
    return text if cond is None else F.when(~cond | cond.isNull(), text)


def row_text(df: DataFrame) -> Column:
    """A row's columns as text: fractions with two decimals, everything else as it prints."""
    return F.array(*[F.col(c).cast("decimal(38,2)").cast("string") if kind.startswith(("double", "decimal"))
                     else F.col(c).cast("string") for c, kind in df.dtypes])
