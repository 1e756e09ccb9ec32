"""Stored runs: audits, re-harmonization law; requested jobs: settings and a full run."""

import os

import pytest
from pyspark.sql import functions as F

from concordia.plans import stored_output


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_reharmonize_is_idempotent(spark, folder):
    from concordia.plans.harmonize import Harmonization
    from concordia.sources.tables import SourceSpec

    once = stored_output.reharmonize_published(spark, folder)
    rows = once.withColumn("_order", F.monotonically_increasing_id())
    spec = SourceSpec("again", 0, "country_name", {c: c for c in ("gdp", "population", "year", "life_expectancy")}, order="_order")
    aliases = spark.read.parquet(os.path.join(folder, "country_aliases.parquet"))
    twice = Harmonization([(spec, rows)], aliases).canonical
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_audit_rows_follow_check_order(spark, folder):
    codes = [r["code"] for r in stored_output.audit_stored_output(spark, folder).collect()]
    assert len(codes) == 19 and codes[0] == "NON_EMPTY" and codes[-1] == "RANGE_YEAR"


def test_required_columns_and_types(spark, folder):
    assert stored_output.check_required_columns(spark, folder).first()["passed"]
    assert [r["code"] for r in stored_output.check_numeric_types(spark, folder).collect()] == [
        "DTYPE_GDP", "DTYPE_POPULATION", "DTYPE_YEAR", "DTYPE_LIFE_EXPECTANCY"
    ]
