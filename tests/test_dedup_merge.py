"""Duplicate statistics, key reduction, duplicate and cross-source conflicts."""

import pytest
from pyspark.sql import functions as F

from concordia.operators.dedup import duplicate_conflicts, duplicate_stats, exact_duplicates, reduce_by_key, reduction_stats
from concordia.plans.harmonize import Harmonization
from concordia.sources.tables import SourceSpec


def test_duplicate_stats(spark):
    df = spark.createDataFrame([(k, i) for i, k in enumerate("AABCCC")], "country_name string, v long")
    assert tuple(duplicate_stats(df, ["country_name"]).first()) == (2, 5, 3)


def test_duplicate_stats_null_key_is_one_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("A",)], "country_name string")
    assert tuple(duplicate_stats(df, ["country_name"]).first()) == (1, 2, 1)


def _frame(spark, rows):
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "row_index bigint, country_name string, gdp double, population double, year bigint, life_expectancy double",
    ).withColumn("entity", F.lit(None).cast("bigint"))


def test_first_non_null_per_column(spark):
    df = _frame(spark, [("India", 3.7, None, None, None), ("India", 3.7, 1400.0, None, None),
                        ("Germany", 4.2, 83.0, None, None), ("Germany", None, 83.0, None, None)])
    got = {r["country_name"]: (r["gdp"], r["population"], r["rows"]) for r in reduce_by_key(df).collect()}
    assert got == {"India": (3.7, 1400.0, 2), "Germany": (4.2, 83.0, 2)}
    assert tuple(reduction_stats(reduce_by_key(df)).first()) == (2, 2)


def test_keep_first_row_keeps_nulls(spark):
    df = _frame(spark, [("A", 1.0, None, None, None), ("A", 2.0, 5.0, None, None)])
    r = reduce_by_key(df, policy="keep_first_row").first()
    assert (r["gdp"], r["population"], r["first_row"]) == (1.0, None, 0)


def test_null_key_reduces_to_one_row(spark):
    df = _frame(spark, [(None, 1.0, None, None, None), (None, None, 2.0, None, None), ("A", 3.0, None, None, None)])
    assert reduce_by_key(df).count() == 2


def test_duplicate_conflict_lists_values_by_first_appearance(spark):
    df = _frame(spark, [("India", 3.7, None, None, None), ("India", 3.9, None, None, None),
                        ("India", 3.7, None, None, None), ("India", 3.70, 5.0, None, None)])
    rows = duplicate_conflicts(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["field"], r["values"], r["value_count"], r["selected_value"]) == ("gdp", [3.7, 3.9], 2, 3.7)


def test_exact_duplicates_name_the_kept_row(spark):
    df = spark.createDataFrame(
        [(0, "A", None), (1, "A", None), (2, "B", 1.0), (3, "A", None), (4, "A", 2.0)],
        "row_index bigint, k string, v double",
    )
    got = sorted(tuple(r) for r in exact_duplicates(df, ["k", "v"]).collect())
    assert got == [(1, 0), (3, 0)]


@pytest.fixture(scope="module")
def aliases(golden_aliases):
    return golden_aliases


def _source(spark, name, priority, rows, cols):
    schema = "row_index bigint, " + ", ".join(f"`{c}` {t}" for c, t in cols)
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)


def test_cross_source_conflict(spark, aliases):
    a = _source(spark, "a", 0, [("USA", 3.7, 1400.0)], [("Country Name", "string"), ("GDP_2023", "double"), ("Population", "double")])
    b = _source(spark, "b", 1, [("United States of America", 3.9)], [("Nation", "string"), ("GDP_2023", "double")])
    h = Harmonization(
        [
            (SourceSpec("a", 0, "Country Name", {"gdp": "GDP_2023", "population": "Population"}), a),
            (SourceSpec("b", 1, "Nation", {"gdp": "GDP_2023"}), b),
        ],
        aliases,
    )
    rows = h.cross_conflicts.collect()
    assert [(r["country_name"], r["field"], r["selected_value"], r["other_value"], r["source"]) for r in rows] == [
        ("UNITED STATES", "gdp", 3.7, 3.9, "b")
    ]
    assert h.canonical.first()["gdp"] == 3.7


def test_three_sources_fill_gaps_in_priority_order(spark, aliases):
    specs = []
    for p, g in enumerate([None, 2.0, 3.0]):
        df = _source(spark, f"s{p}", p, [("India", g)], [("country", "string"), ("gdp", "double")])
        specs.append((SourceSpec(f"s{p}", p, "country", {"gdp": "gdp"}), df))
    h = Harmonization(specs, aliases)
    assert h.canonical.first()["gdp"] == 2.0
    conflicts = [(r["selected_value"], r["other_value"], r["source"]) for r in h.cross_conflicts.collect()]
    assert conflicts == [(2.0, 3.0, "s2")]


def test_sources_are_reduced_before_merging(spark, aliases):
    left = _source(spark, "l", 0, [("Germany", None), ("Germany", 4.2)], [("country", "string"), ("gdp", "double")])
    right = _source(spark, "r", 1, [("Germany", 3.9)], [("country", "string"), ("gdp", "double")])
    h = Harmonization(
        [(SourceSpec("l", 0, "country", {"gdp": "gdp"}), left), (SourceSpec("r", 1, "country", {"gdp": "gdp"}), right)],
        aliases,
    )
    assert h.canonical.collect()[0]["gdp"] == 4.2


def test_hot_group_of_copies_is_split_and_complete(spark):
    rows = [(i, "HOT", 1.0) for i in range(0, 3000, 2)]
    rows += [(i, f"K{i}", float(i)) for i in range(1, 3000, 2)]
    rows += [(5001, "PAIR", 2.0), (5003, "PAIR", 2.0)]
    df = spark.createDataFrame(rows, "row_index bigint, k string, v double")
    got = {r["row_index"]: r["kept_row_index"] for r in exact_duplicates(df, ["k", "v"]).collect()}
    expected = {i: 0 for i in range(2, 3000, 2)}
    expected[5003] = 5001
    assert got == expected


def test_capped_value_list_keeps_the_full_count(spark):
    df = _frame(spark, [("A", float(v), None, None, None) for v in (3, 1, 2, 1, 5)])
    r = duplicate_conflicts(df, max_values=2).first()
    assert (r["values"], r["value_count"], r["selected_value"]) == ([3.0, 1.0], 4, 3.0)
