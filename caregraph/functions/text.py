"""Text column helpers.

Spark's ``trim`` removes only the space character. Clinical exports carry tabs, line breaks and
no-break spaces around codes and names, so trimming here removes every character that Unicode
(and Python's ``str.strip``) treats as white space.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point whose str.isspace() is true: the set that str.strip() removes.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with an empty result turned into null."""
    s = strip(c)
    return F.when(s != F.lit(""), s)


def is_blank(c: str | Column) -> Column:
    """True for non-null text that is empty after trimming; a null is never blank."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(False))


def nan_to_null(c: str | Column) -> Column:
    """Doubles: NaN becomes null, so comparisons and averages skip it."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def prefixed_id(prefix: str, *parts: str | Column, sep: str = "_") -> Column:
    """Node id such as ``p_10000001`` or ``d_4280_9``: prefix plus parts joined by ``sep``.

    Null when any part is null (Spark ``concat`` semantics).
    """
    pieces: list[Column] = [F.lit(prefix)]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col_of(p).cast("string"))
    return F.concat(*pieces)


def truncate_text(c: str | Column, limit: int, suffix: str) -> Column:
    """First ``limit`` characters plus ``suffix`` when the text is longer than ``limit``."""
    x = col_of(c)
    return F.when(F.length(x) > limit, F.concat(F.substring(x, 1, limit), F.lit(suffix))).otherwise(x)
