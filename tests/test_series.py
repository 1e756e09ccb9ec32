"""Yearly series, medians, slips of unit and imputed runs against plain versions; small rows are made up for these tests."""

import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from concordia.operators.medians import positive_medians
from concordia.plans.indicator_jobs import change_log, harmonize_sources, lineage_type_counts, resolve_entities
from concordia.plans.series_jobs import country_year_series, harmonize_sources_with_imputation, unit_slips, yearly_series


def test_medians_equal_the_standard_library(spark):
    rng = np.random.default_rng(2)
    rows = [(k, float(v)) for k in range(12) for v in np.exp(rng.normal(size=k * 40 + 1) * (k % 3)).round(k % 4 + 1) + 0.01]
    found = {r.k: r.median for r in positive_medians(spark.createDataFrame(rows, "k int, v double"), ["k"], "v").collect()}
    assert found == {k: statistics.median(v for at, v in rows if at == k) for k in range(12)}


def test_gaps_lie_on_a_line_between_known_values(spark):
    rows = [("A", 2000, 1.0, None, 5.0), ("A", 2001, None, None, None), ("A", 2004, 3.0, 7.0, None), ("A", 1800, 9.0, 9.0, 9.0), ("A", None, 9.0, 9.0, 9.0), ("", 2010, None, 1.0, None)]
    found = yearly_series(spark.createDataFrame(rows, "country_name string, year bigint, gdp double, population double, life_expectancy double"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("", 2010, None, 1.0, None, []), ("A", 2000, 1.0, None, 5.0, []), ("A", 2001, 1.5, None, None, ["gdp"]), ("A", 2002, 2.0, None, None, ["gdp"]),
        ("A", 2003, 2.5, None, None, ["gdp"]), ("A", 2004, 3.0, 7.0, None, [])]


def test_series_has_one_event_per_filled_value(spark, data_dir, scratch):
    series = country_year_series(spark, f"{data_dir}/odd", f"{scratch}/run").collect()
    assert spark.read.parquet(f"{scratch}/run/lineage").count() == sum(len(r.filled) for r in series) > 0


def test_unit_slips(spark, scratch, golden_aliases):
    econ = [(k, "USA", 20.0 + k, 300.0) for k in range(5)] + [(5, "usa", 21000.0, 0.3), (6, None, 1.0, 1.0), (7, "Elsewhere", 5.0, float("inf")), (8, "USA", -1.0, float("nan"))]
    feed = [(0, "US", "$0.021", "300 m"), (1, "Elsewhere", "5000000", "n/a"), (2, "Elsewhere", "5.1", "0")]
    spark.createDataFrame(econ, "row_index bigint, country_label string, gdp_2023 double, population_mn double").write.parquet(f"{scratch}/econ_export.parquet")
    spark.createDataFrame(feed, "row_index bigint, country string, gdp_usd string, pop string").write.parquet(f"{scratch}/registry_feed.parquet")
    golden_aliases.write.parquet(f"{scratch}/country_aliases.parquet")
    assert sorted(tuple(r) for r in unit_slips(spark, scratch).collect()) == [
        ("econ_export", "gdp", 5, "UNITED STATES", 21000.0, 22.0, 1000.0), ("econ_export", "population", 5, "UNITED STATES", 0.3, 300.0, 0.001),
        ("registry_feed", "gdp", 0, "UNITED STATES", 0.021, 22.0, 0.001), ("registry_feed", "gdp", 1, "ELSEWHERE", 5000000.0, 5.1, 1e6)]


def test_imputed_run_names_what_was_filled(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    filled = {r.country_name: r for r in harmonize_sources_with_imputation(spark, folder, out=f"{scratch}/run").collect()}
    plain = {r.country_name: r for r in harmonize_sources(spark, folder).collect()}
    assert set(filled) == set(plain)
    assert sum(r.missing_value_events for r in filled.values()) == spark.read.parquet(f"{scratch}/run/lineage").count()
    # econ_export comes first and has gdp: a country's value is its first known or filled cell there.
    econ = spark.read.parquet(f"{folder}/econ_export.parquet")
    usable = F.when(~F.isnan("gdp_2023") & (F.col("gdp_2023") >= 0), F.col("gdp_2023"))
    mean = econ.agg(F.avg(usable)).first()[0]
    names = {r.row_index: r.country_name for r in resolve_entities(spark, folder).collect()}
    firsts = {}
    for r in econ.select("row_index", usable.alias("v")).orderBy("row_index").collect():
        firsts.setdefault(names[r.row_index], r.v)
    for name, value in firsts.items():
        assert math.isclose(filled[name].gdp, mean if value is None else value) and ("gdp" in filled[name].imputed_fields) == (value is None)


def test_change_log_has_one_row_per_event(spark, data_dir):
    log = change_log(spark, f"{data_dir}/odd").groupBy("transformation_type").agg(F.count("*").alias("n"), F.countDistinct("source_dataset", "source_column", "row_index").alias("keys")).collect()
    counts = {r.transformation_type: r.events for r in lineage_type_counts(spark, f"{data_dir}/odd").collect() if r.events}
    assert {r.transformation_type: r.n for r in log} == counts and all(r.n == r["keys"] for r in log)
