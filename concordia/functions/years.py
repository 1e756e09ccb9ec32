"""Year extraction from free-text date cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import YEAR_PATTERN
from .numbers import plain_number_value
from .text import strip_text

# Date layouts recognised before falling back to a year inside the text:
# (shape that the trimmed text must have, Spark datetime pattern that validates it).
DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
)
MONTH_YEAR_PATTERN = r"(?i)^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) ([0-9]{4})$"


def year_cascade(stripped: Column, whole: Column, year_min: int = 1900, year_max: int = 2100) -> Column:
    """The year cascade over already stripped text and its comma-free whole-number value."""
    s = stripped
    candidates = []
    for shape, fmt in DATE_FORMS:
        candidates.append(F.when(s.rlike(shape), F.year(F.try_to_timestamp(s, F.lit(fmt)))))
    month_year = F.regexp_extract(s, MONTH_YEAR_PATTERN, 2)
    candidates.append(F.when(month_year != "", month_year.cast("int")))
    in_text = F.regexp_extract(s, YEAR_PATTERN, 1)
    candidates.append(F.when(in_text != "", in_text.cast("int")))
    candidates.append(
        F.when((whole >= year_min) & (whole <= year_max) & (whole == F.floor(whole)), whole.cast("int"))
    )
    return F.coalesce(*candidates).cast("bigint")


def with_year(df: DataFrame, text: Column, out: str, year_min: int = 1900, year_max: int = 2100) -> DataFrame:
    """Add column ``out`` with the year of ``text``, in stages so each intermediate is computed once."""
    staged = df.withColumn("_year_s", strip_text(text))
    staged = staged.withColumn("_year_w", plain_number_value(F.regexp_replace(F.col("_year_s"), ",", "")))
    staged = staged.withColumn(out, year_cascade(F.col("_year_s"), F.col("_year_w"), year_min, year_max))
    return staged.drop("_year_s", "_year_w")


def extract_year(text: Column, year_min: int = 1900, year_max: int = 2100) -> Column:
    """Year of a free-text date cell as a bigint, NULL when none is found.

    In order: a date in one of ``DATE_FORMS`` or ``Mon yyyy`` gives its year,
    whatever it is; else the first 19xx or 20xx not touching another digit;
    else, with commas removed, the whole text as an integer from ``year_min``
    to ``year_max``. On large frames prefer ``with_year``, which computes the
    stripped text once.
    """
    s = strip_text(text)
    return year_cascade(s, plain_number_value(F.regexp_replace(s, ",", "")), year_min, year_max)
