"""Decisions on edge behaviour: gate-driven status, dedup order, numeric years, cleaning events, copy rows."""

import pytest
from pyspark.sql import functions as F

from concordia.config import Settings
from concordia.plans.harmonize import Harmonization
from concordia.sources.tables import SourceSpec


def _run(spark, aliases, rows, schema, spec, settings=Settings()):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_index bigint, " + schema)
    return Harmonization([(spec, df)], aliases, settings)


def test_status_follows_the_gate_for_many_sources(spark, golden_aliases):
    spec = SourceSpec("s", 0, "Country", {"gdp": "gdp"})
    h = _run(spark, golden_aliases, [("Atlantis", 1.0), ("Lemuria", 2.0)], "Country string, gdp double", spec)
    assert h.summary().first()["validation_status"] == "FAIL"


def test_exact_dedup_runs_after_imputation(spark, golden_aliases):
    spec = SourceSpec("s", 0, "Country", {"gdp": "gdp"})
    settings = Settings(missing_imputation="constant", fill_value=1.0)
    h = _run(spark, golden_aliases, [("USA", None), ("USA", 1.0)], "Country string, gdp double", spec, settings)
    assert h.survivors("s").count() == 1
    assert h.removed_copies("s").collect()[0]["row_index"] == 1


def test_numeric_years_are_kept_and_fractional_years_dropped(spark, golden_aliases):
    spec = SourceSpec("s", 0, "Country", {"year": "yr"})
    h = _run(spark, golden_aliases, [("USA", 1850.0), ("India", 2020.5)], "Country string, yr double", spec)
    years = {r["country_name"]: r["year"] for r in h.canonical.collect()}
    assert years == {"UNITED STATES": 1850, "INDIA": None}
    assert not any(r["year_normalized"] for r in h.cleaned["s"].collect())


def test_numeric_cleaning_events_follow_the_short_form(spark, golden_aliases):
    spec = SourceSpec("s", 0, "Country", {"life_expectancy": "le"})
    rows = [("USA", "77.2"), ("USA", "81.0"), ("USA", "1234567"), ("USA", " 70.1 "), ("USA", "70.1 yrs")]
    h = _run(spark, golden_aliases, rows, "Country string, le string", spec)
    events = h.lineage(types=("NUMERIC_CLEANING",)).collect()
    assert sorted(e["original_value"] for e in events) == ["70.1 yrs", "81.0"]


def test_copy_events_cite_the_removed_row(spark, golden_aliases):
    spec = SourceSpec("s", 0, "Country", {"gdp": "gdp"})
    h = _run(spark, golden_aliases, [("USA", 1.0), ("India", 2.0), ("USA", 1.0)], "Country string, gdp double", spec)
    events = h.lineage(types=("DUPLICATE_RESOLUTION",)).collect()
    assert [(e["row_index"], e["transformed_value"]) for e in events] == [(2, "0")]


def test_lineage_type_filter_generates_only_requested_events(spark, golden_aliases):
    spec = SourceSpec("s", 0, "Country", {"gdp": "gdp"})
    h = _run(spark, golden_aliases, [("usa", 1.0), ("India", -2.0)], "Country string, gdp double", spec)
    kinds = {r[0] for r in h.lineage(types=("RANGE_VIOLATION", "COUNTRY_NORMALIZATION")).select("transformation_type").collect()}
    assert kinds == {"RANGE_VIOLATION", "COUNTRY_NORMALIZATION"}


@pytest.mark.parametrize("policy", ["keep_first_non_null", "keep_first_row"])
def test_policies_agree_when_first_row_is_full(spark, golden_aliases, policy):
    spec = SourceSpec("s", 0, "Country", {"gdp": "gdp"})
    h = _run(spark, golden_aliases, [("USA", 1.0), ("USA", 2.0)], "Country string, gdp double", spec, Settings(conflict_policy=policy))
    assert h.canonical.select(F.col("gdp")).first()[0] == 1.0
