"""Column builders: label normalization, number and year extraction, display form."""

import pytest
from pyspark.sql import functions as F

from concordia.functions import extract_number, extract_year, is_plain_number, normalize_label, short_number


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_label(spark):
    values = ["  U.S.A. ", "GERMANY ", "North-X", "Türkiye", "United-States", "a \t b", None, "Pélovia (the)"]
    assert _apply(spark, values, normalize_label) == [
        "usa", "germany", "northx", "türkiye", "unitedstates", "a b", None, "pélovia the"
    ]


def test_normalize_label_is_idempotent_and_case_blind(spark):
    values = ["Republic of  Vineth.", "VINETH", " vineth. ", "Kés-ovia"]
    once = _apply(spark, values, normalize_label)
    twice = _apply(spark, once, normalize_label)
    upper = _apply(spark, [v.upper() for v in values], normalize_label)
    assert once == twice == upper


def test_extract_number_binds_sign_to_decimals(spark):
    values = ["-5", "-5.0", "1,400", "1.2e6", ".5", "$23.3T", "77.2 years", "81.0", "70.1 yrs", "no data", "—", None]
    assert _apply(spark, values, extract_number) == [5.0, -5.0, 1.0, 1.2, 0.5, 23.3, 77.2, 81.0, 70.1, None, None, None]


@pytest.mark.parametrize(
    "text,year",
    [
        ("2023-01-01", 2023), ("23/01/2023", 2023), ("2023.01", 2023), ("Jan 2023", 2023), ("2023", 2023),
        ("bogus", None), ("reported 2023 fiscal", 2023), ("FY2024", 2024), ("20230115", 2023), ("2,023", 2023),
        ("2100", 2100), ("2150", None), ("19999", None), ("1850-03-01", 1850), ("Q2 2023", 2023),
        ("2015-06-30T00:00:00", 2015), ("  2010  ", 2010), ("unknown", None), (None, None),
    ],
)
def test_extract_year(spark, text, year):
    assert _apply(spark, [text], extract_year) == [year]


def test_short_number(spark):
    values = [81.0, 70.1, 120.0, 0.0, 100000.0, 1234567.0, 77.25]
    assert _apply(spark, values, short_number, "double") == ["81", "70.1", "120", "0", "100000", "1.23457e+06", "77.25"]


def test_plain_number(spark):
    values = ["1", " -2.5 ", "1e3", ".5", "5.", "1,000", "abc", "NaN", "inf", ""]
    assert _apply(spark, values, is_plain_number) == [True, True, True, True, True, False, False, False, False, False]
