"""Row cleaning of one source: ranges, imputation policies, settings."""

import pytest

from concordia.config import Settings
from concordia.operators.cleaning import clean_rows
from concordia.operators.entities import alias_dictionary
from concordia.sources.tables import SourceSpec

SPEC = SourceSpec("s", 0, "Country", {"gdp": "gdp", "year": "Year", "life_expectancy": "LE"})


def _clean(spark, aliases, rows, settings=Settings()):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "row_index bigint, Country string, gdp string, Year string, LE double"
    )
    return clean_rows(SPEC, df, alias_dictionary(aliases), settings).orderBy("row_index").collect()


def test_range_violations_null_the_value_and_keep_the_row(spark, golden_aliases):
    rows = _clean(spark, golden_aliases, [("USA", "150", "2020", 150.0), ("USA", "70", "2020", 70.0), ("USA", "-1", None, float("nan"))])
    assert [r["life_expectancy"] for r in rows] == [None, 70.0, None]
    assert [r["life_expectancy_range_violation"] for r in rows] == [True, False, False]
    assert [r["gdp"] for r in rows] == [150.0, 70.0, 1.0]


def test_conversion_errors_flag_text_without_number(spark, golden_aliases):
    rows = _clean(spark, golden_aliases, [("USA", "no data", None, None), ("USA", "n/a", None, None), ("USA", None, None, None)])
    assert [r["gdp_conversion_error"] for r in rows] == [True, False, False]


def test_constant_imputation(spark, golden_aliases):
    settings = Settings(missing_imputation="constant", fill_value=2023.0)
    rows = _clean(spark, golden_aliases, [("USA", "1", None, None), ("USA", None, None, None), ("USA", "3", None, None)], settings)
    assert [r["gdp"] for r in rows] == [1.0, 2023.0, 3.0]
    assert [r["gdp_imputed"] for r in rows] == [False, True, False]


def test_none_policy_changes_nothing(spark, golden_aliases):
    rows = _clean(spark, golden_aliases, [("USA", None, None, None)])
    assert rows[0]["gdp"] is None and not rows[0]["gdp_imputed"]


def test_mean_imputation_and_all_null_column(spark, golden_aliases):
    settings = Settings(missing_imputation="mean")
    rows = _clean(spark, golden_aliases, [("USA", "1", None, None), ("USA", None, None, None), ("USA", "3", None, None)], settings)
    assert [r["gdp"] for r in rows] == [1.0, 2.0, 3.0]
    assert [r["life_expectancy"] for r in rows] == [None, None, None]
    assert not any(r["life_expectancy_imputed"] for r in rows)


def test_default_year(spark, golden_aliases):
    settings = Settings(year_imputation="default", default_year=2023)
    rows = _clean(spark, golden_aliases, [("USA", None, "missing", None), ("USA", None, "2001", None)], settings)
    assert [r["year"] for r in rows] == [2023, 2001]
    assert [r["year_imputed"] for r in rows] == [True, False]


def test_unknown_policies_are_rejected():
    with pytest.raises(ValueError):
        Settings(missing_imputation="median")
    with pytest.raises(ValueError):
        Settings(conflict_policy="Keep_First_Row ")
    assert Settings(missing_imputation="mean").missing_imputation == "column_mean"
