"""Column builders for numbers: extraction from text, NaN handling, ranges, rounding, display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import NUMBER_PATTERN, PLAIN_NUMBER_PATTERN


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing: NaN becomes NULL, everything else is kept."""
    return F.when(~F.isnan(c), c)


def extract_number(text: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """First number found in a text cell as a double, NULL when there is none.

    The default pattern binds a sign only to decimals and stops at separators:
    ``-5`` gives 5, ``-5.0`` gives -5, ``1,400`` gives 1 and ``1.2e6`` gives 1.2.
    """
    found = F.regexp_extract(text, pattern, 0)
    return F.when(found != "", found.try_cast("double"))


def is_plain_number(text: Column) -> Column:
    """True when the trimmed text is a plain decimal number (sign, digits, point, exponent)."""
    return text.rlike(PLAIN_NUMBER_PATTERN)


def plain_number_value(text: Column) -> Column:
    """The value of a plain decimal number text, else NULL."""
    return F.when(is_plain_number(text), F.trim(text).try_cast("double"))


def within(c: Column, lo: float | None, hi: float | None) -> Column:
    """True when ``c`` lies within the inclusive bounds; NULL when ``c`` is NULL."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (c <= F.lit(float(hi)))
    return F.when(c.isNotNull(), cond)


def round2(c: Column) -> Column:
    """Round to two places, half up."""
    return F.round(c, 2)


def short_number(c: Column) -> Column:
    """Shortest display with at most six significant digits: 81.0 gives '81', 70.1 gives '70.1'."""
    text = F.format_string("%.6g", c)
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+(?=e|$)", "$1")
    return F.regexp_replace(text, r"\.(?=e|$)", "")
