"""Plan shape: broadcast label lookup, no Python evaluation, pushed-down scans."""

import os

import pytest

from concordia.plans import indicator_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_lookup_is_broadcast(spark, folder):
    plan = _plan(indicator_jobs.harmonization(spark, folder).canonical)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", ["lineage_log", "profile_columns", "validation_gate", "conflict_log"])
def test_no_python_in_the_plan(spark, folder, job):
    plan = _plan(getattr(indicator_jobs, job)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_reduction_uses_hash_aggregation(spark, folder):
    plan = _plan(indicator_jobs.harmonization(spark, folder).canonical)
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan.split("BroadcastExchange")[0]


def test_scan_reads_only_needed_columns(spark, folder):
    plan = indicator_jobs.extract_numbers(spark, folder)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "registry_feed" in line][0]
    assert "gdp_usd" in scan and "trade_destination" not in scan
