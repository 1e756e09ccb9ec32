"""The validation gate and the quality score on small canonical tables."""

import pytest

from concordia.operators.quality import score_table
from concordia.operators.validation import gate_status, validation_checks, validation_gate

SCHEMA = "country_name string, iso_alpha2 string, iso_alpha3 string, gdp double, population double, year bigint, life_expectancy double"
GOOD = [("GERMANY", "DE", "DEU", 4.2, 83.0, 2023, 81.0), ("UNITED STATES", "US", "USA", 23.3, 331.0, 2023, 77.2)]


def _gate(spark, rows):
    return {r["code"]: r for r in validation_gate(spark.createDataFrame(rows, SCHEMA)).collect()}


def _events(spark, conversion=0, rng=0):
    return spark.createDataFrame([(conversion, rng)], "conversion_errors bigint, range_violations bigint")


def test_good_table_passes_with_high_score(spark):
    gate = _gate(spark, GOOD)
    assert len(gate) == 19 and all(r["passed"] for r in gate.values())
    assert [c for c in gate] [:4] == ["NON_EMPTY", "REQUIRED_COLUMNS", "COUNTRY_KEY", "NO_DUPLICATES"]
    score = score_table(spark.createDataFrame(GOOD, SCHEMA), _events(spark)).first()["score"]
    assert score >= 95


def test_check_order(spark):
    rows = validation_gate(spark.createDataFrame(GOOD, SCHEMA)).orderBy("position").collect()
    assert [r["code"] for r in rows][-8:] == [
        "DTYPE_GDP", "DTYPE_POPULATION", "DTYPE_YEAR", "DTYPE_LIFE_EXPECTANCY",
        "RANGE_GDP", "RANGE_POPULATION", "RANGE_LIFE_EXPECTANCY", "RANGE_YEAR",
    ]


@pytest.mark.parametrize(
    "change,failing",
    [
        (lambda r: r[:6] + (None,), "MISSING_LIFE_EXPECTANCY"),
        (lambda r: r[:6] + (130.0,), "RANGE_LIFE_EXPECTANCY"),
        (lambda r: ("GERMANY",) + r[1:], "NO_DUPLICATES"),
    ],
)
def test_each_failure_is_caught(spark, change, failing):
    rows = [change(r) for r in GOOD]
    gate = _gate(spark, rows)
    assert not gate[failing]["passed"]
    assert {r["status"] for r in gate.values()} == {"FAIL"}


def test_value_at_limit_passes(spark):
    rows = [("A", "AA", "AAA", 0.0, 0.0, 1900, 0.0), ("B", "BB", "BBB", 1.0, 1.0, 2100, 120.0)]
    gate = _gate(spark, rows)
    assert all(gate[c]["passed"] for c in ("RANGE_GDP", "RANGE_YEAR", "RANGE_LIFE_EXPECTANCY"))


def test_unresolved_keys_fail_country_key(spark):
    rows = GOOD + [("ATLANTIS", None, None, 1.0, 1.0, 2020, 70.0)] * 1
    gate = _gate(spark, rows)
    assert gate["COUNTRY_KEY"]["actual"] == pytest.approx(33.33)
    assert not gate["COUNTRY_KEY"]["passed"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    gate = {r["code"]: r for r in validation_gate(empty).collect()}
    assert not gate["NON_EMPTY"]["passed"]
    assert gate["COUNTRY_KEY"]["actual"] == 100.0
    assert gate["NO_DUPLICATES"]["passed"]
    assert score_table(empty, _events(spark)).first()["score"] == 0.0


def test_grouped_checks_per_run(spark):
    rows = [(1, *GOOD[0]), (1, *GOOD[1]), (2, "X", None, None, -1.0, 1.0, 1800, 70.0)]
    df = spark.createDataFrame(rows, "run_id long, " + SCHEMA)
    status = {r["run_id"]: (r["status"], r["failed_codes"]) for r in gate_status(validation_checks(df, ["run_id"]), ["run_id"]).collect()}
    assert status[1] == ("PASS", [])
    assert status[2][0] == "FAIL"
    assert status[2][1] == ["COUNTRY_KEY", "MISSING_ISO_ALPHA2", "MISSING_ISO_ALPHA3", "RANGE_GDP", "RANGE_YEAR"]


def test_score_caps_ratios(spark):
    df = spark.createDataFrame(GOOD, SCHEMA)
    s = score_table(df, _events(spark, conversion=10, rng=1)).first()
    assert s["conversion"] == 15.0 and s["range"] == 7.5 and s["score"] == 77.5
