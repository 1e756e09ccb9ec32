"""The two-source sample run: output rows, scores, lineage counts and the gate."""

import pytest

from concordia.plans.harmonize import Harmonization

EXPECTED = [
    ("BRAZIL", "BR", "BRA", None, None, 2023, None),
    ("GERMANY", "DE", "DEU", 4.2, 83.0, 2023, 81.0),
    ("INDIA", "IN", "IND", 3.7, 1400.0, 2023, 70.1),
    ("UNITED STATES", "US", "USA", 23.3, 331.0, 2023, 77.2),
]


@pytest.fixture(scope="module")
def run(golden_sources, golden_aliases):
    return Harmonization(golden_sources, golden_aliases)


def test_canonical_rows(run):
    rows = [tuple(r) for r in run.canonical.collect()]
    assert rows == EXPECTED
    assert run.canonical.columns == [
        "country_name", "iso_alpha2", "iso_alpha3", "gdp", "population", "year", "life_expectancy"
    ]


def test_scores(run):
    profiles = {r["source_dataset"]: r["score"] for r in run.profiles.collect()}
    assert profiles == {"world_bank": 78.89, "un": 82.92}
    assert run.score_before.first()["score"] == pytest.approx(80.5, abs=0.01)
    after = run.score_after.first()
    assert after["score"] == pytest.approx(97.32, abs=0.01)
    assert after["missing"] == pytest.approx(2.68, abs=0.01)


def test_lineage_counts_match_log(run):
    counts = {r["transformation_type"]: r["events"] for r in run.lineage_counts.collect()}
    nonzero = {k: v for k, v in counts.items() if v}
    assert nonzero == {
        "SCHEMA_MAPPING": 30,
        "COUNTRY_NORMALIZATION": 9,
        "DATE_NORMALIZATION": 4,
        "NUMERIC_CLEANING": 3,
        "DUPLICATE_RESOLUTION": 1,
    }
    log = run.lineage()
    assert log.count() == 47
    by_type = {r[0]: r[1] for r in log.groupBy("transformation_type").count().collect()}
    assert by_type == nonzero


def test_gate_passes(run):
    gate = run.validation.orderBy("position").collect()
    assert len(gate) == 19
    assert all(r["passed"] for r in gate)
    assert {r["status"] for r in gate} == {"PASS"}


def test_summary(run):
    s = run.summary().first()
    assert s["rows_in"] == 10 and s["rows_out"] == 4
    assert s["duplicates_removed"] == 3
    assert s["missing_before"] == 3 and s["missing_after"] == 3
    assert s["cross_conflicts"] == 0 and s["duplicate_conflicts"] == 0
    assert s["lineage_events"] == 47
    assert s["validation_status"] == "PASS"
    assert s["input_columns"] == ["Country Name", "GDP_2023", "Population", "Nation", "Year", "Life_Expectancy"]


def test_result_does_not_depend_on_partitioning(golden_sources, golden_aliases):
    spread = [(spec, df.repartition(5)) for spec, df in golden_sources]
    rows = [tuple(r) for r in Harmonization(spread, golden_aliases).canonical.collect()]
    assert rows == EXPECTED
