"""Sinks: CSV round trip, keyed table guard, JSON records."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from concordia.plans import indicator_jobs, stored_output

SCHEMA = "country_name string, iso_alpha2 string, iso_alpha3 string, gdp double, population double, year bigint, life_expectancy double"
ROWS = [("", None, None, 1.5, None, None, None), ("A,B", "AB", "ABC", None, 2.0, 2020, 70.1), ("C", "CC", "CCC", 3.0, 4.0, 1999, 81.0)]


def test_json_records_turn_non_finite_into_null(spark):
    from concordia.config import CANONICAL_COLUMNS

    df = spark.createDataFrame([("X", None, None, float("nan"), float("inf"), 2020, None)], SCHEMA)
    fields = [F.when(~(F.isnan(F.col(c)) | (F.abs(F.col(c)) == float("inf"))), F.col(c)).alias(c) if c in ("gdp", "population", "life_expectancy") else F.col(c) for c in CANONICAL_COLUMNS]
    text = df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})).first()[0]
    assert json.loads(text) == {"country_name": "X", "iso_alpha2": None, "iso_alpha3": None, "gdp": None, "population": None, "year": 2020, "life_expectancy": None}


@pytest.fixture()
def clean_folder(spark, scratch):
    """Three small exports, made up for the test, that agree and have no gaps."""
    tables = {
        "country_aliases": ([("CHAD", 0, "TD", "TCD", ["Tchad"]), ("PERU", 1, "PE", "PER", [])], "canonical string, position bigint, iso_alpha2 string, iso_alpha3 string, aliases array<string>"),
        "econ_export": ([(0, "Chad", 1.5, 18.0), (1, "tchad", 1.5, 18.0), (2, "PER", 2.5, 34.0)], "row_index bigint, country_label string, gdp_2023 double, population_mn double"),
        "health_survey": ([(0, "Chad", "2021", "53.1 years"), (1, "Peru", "2022-01-01", "76.0")], "row_index bigint, nation string, year_text string, life_expectancy_text string"),
        "registry_feed": ([(0, "TD", "$1.5", "18", 2021, 53.1)], "row_index bigint, country string, gdp_usd string, pop string, report_year bigint, life_exp double"),
    }
    folder = os.path.join(scratch, "tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


CLEAN = [("CHAD", "TD", "TCD", 1.5, 18.0, 2021, 53.1), ("PERU", "PE", "PER", 2.5, 34.0, 2022, 76.0)]


def test_jobs_leave_their_reports(spark, scratch, clean_folder):
    table = indicator_jobs.harmonize_sources(spark, clean_folder, os.path.join(scratch, "all"), "steps_test")
    assert list(map(tuple, table.collect())) == CLEAN
    counts = {n: spark.read.json(os.path.join(scratch, "all", "reports", n)).count() for n in ("summary", "quality", "validation")}
    assert counts["summary"] == 1 and counts["quality"] == 8 and counts["validation"] >= 19
    assert any(f.endswith(".json.gz") for f in os.listdir(os.path.join(scratch, "all", "reports", "lineage")))
    cleaned = indicator_jobs.clean_source(spark, clean_folder, os.path.join(scratch, "clean"))
    assert cleaned.count() == 2
    assert spark.read.json(os.path.join(scratch, "clean", "profiles")).first()["row_count"] == 2
    assert spark.read.json(os.path.join(scratch, "clean", "lineage")).count() > 0
    assert any(f.endswith(".json.gz") for f in os.listdir(os.path.join(scratch, "clean", "lineage")))
    indicator_jobs.merge_first_non_null(spark, clean_folder, os.path.join(scratch, "merge"))
    assert spark.read.json(os.path.join(scratch, "merge", "reduction")).first().asDict() == {"groups_found": 0, "rows_removed": 0}


def test_profile_by_country(spark, clean_folder):
    rows = {(r["source_dataset"], r["country_name"], r["column_name"]): tuple(r)[3:] for r in indicator_jobs.profile_columns_by_key(spark, clean_folder).collect()}
    assert rows["econ_export", "CHAD", "country_label"] == (2, 0, 0.0, 2)
    assert rows["econ_export", "CHAD", "gdp_2023"] == (2, 0, 0.0, 1)
    assert len(rows) == 2 * 3 + 2 * 3 + 5


def test_changes_between_runs(spark, scratch):
    row = "run_id bigint, published_at timestamp, country_name string, gdp double, population double, year bigint, life_expectancy double"
    at = [datetime.datetime(2024, 1, d) for d in (1, 2, 3)]
    nan = float("nan")
    rows = [
        (7, at[0], "A", 1.0, nan, 2020, 70.0), (7, at[0], None, 1.0, 1.0, 2020, 70.0), (7, at[0], "C", 1.0, 1.0, 2020, 70.0),
        (3, at[1], "A", 2.0, None, 2021, 70.0), (3, at[1], "", 1.0, 1.0, 2020, 70.0), (3, at[1], "D", 1.0, 1.0, 2020, 70.0),
        (5, at[2], "A", None, None, 2021, 70.0), (5, at[2], "D", 1.0, 1.0, 2020, 70.0), (5, at[2], "D", 1.0, 1.0, 2020, 70.0), (5, at[2], "", 1.0, 1.0, 2020, 70.0),
    ]
    spark.createDataFrame(rows, row).write.parquet(os.path.join(scratch, "published_output.parquet"))
    assert {tuple(r) for r in stored_output.published_run_changes(spark, scratch).collect()} == {
        (3, 7, "A", "gdp", "changed", 1.0, 2.0), (3, 7, "A", "year", "changed", 2020.0, 2021.0),
        (3, 7, "C", "*", "removed", None, None), (3, 7, "D", "*", "added", None, None),
        (5, 3, "A", "gdp", "changed", 2.0, None), (5, 3, "D", "*", "ambiguous", None, None),
    }
