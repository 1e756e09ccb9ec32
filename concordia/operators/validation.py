"""The validation gate: nineteen critical checks on a canonical table.

All checks of a table (or of every group, such as every stored run) come from
one two-level aggregation: first by group and key, which also yields distinct
keys, then by group. The check rows are then generated with ``inline``; a
value exactly at its limit passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import CANONICAL_COLUMNS, VALUE_COLUMNS, Ranges, Thresholds
from ..functions import nan_to_null, plain_number_value, round2

CHECK_SCHEMA = "position int, code string, passed boolean, actual double, limit double"
# Order of the range rules in the gate.
RANGE_COLUMNS = ("gdp", "population", "life_expectancy", "year")


def _missing(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def _as_number(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, T.NumericType):
        return nan_to_null(F.col(c).cast("double"))
    if isinstance(dt, T.StringType):
        return plain_number_value(F.col(c))
    return F.lit(None).cast("double")


def _outside(v: Column, lo, hi) -> Column:
    conds = []
    if lo is not None:
        conds.append(v < F.lit(float(lo)))
    if hi is not None:
        conds.append(v > F.lit(float(hi)))
    if not conds:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False))


def validation_checks(
    table: DataFrame,
    group: list[str] = (),
    thresholds: Thresholds = Thresholds(),
    ranges: Ranges = Ranges(),
) -> DataFrame:
    """One row per group and check, in check order.

    Columns: ``group..., position, code, passed, actual, limit, null_keys,
    percentage, missing_columns``. ``actual`` is NULL for REQUIRED_COLUMNS and
    DTYPE checks. Per-column checks are skipped for absent columns.
    """
    present = [c for c in table.columns if c not in group]
    has = set(present)
    missing_cols = [c for c in CANONICAL_COLUMNS if c not in has]
    key = "country_name" if "country_name" in has else None

    row_terms = {"n": F.lit(1)}
    if key:
        no_key = F.col(key).isNull() | (F.col(key) == "")
        if "iso_alpha2" in has and "iso_alpha3" in has:
            no_key = no_key | (F.col("iso_alpha2").isNull() & F.col("iso_alpha3").isNull())
        row_terms["no_key"] = no_key.cast("int")
        row_terms["null_key"] = F.col(key).isNull().cast("int")
    for c in CANONICAL_COLUMNS:
        if c in has:
            row_terms[f"miss_{c}"] = _missing(table, c).cast("int")
    for c in RANGE_COLUMNS:
        if c in has:
            lo, hi = ranges.bounds(c)
            row_terms[f"bad_{c}"] = _outside(_as_number(table, c), lo, hi).cast("int")

    per_key = table.groupBy(*group, *([key] if key else [])).agg(
        *[F.sum(v).alias(k) for k, v in row_terms.items()]
    )
    totals = per_key.groupBy(*group).agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in row_terms],
        F.count(F.lit(1)).alias("keys"),
    )
    n = F.col("n")
    empty = n == 0

    def pct(count: Column) -> Column:
        return F.when(empty, F.lit(100.0)).otherwise(round2(count * 100.0 / n))

    def check(code, passed, actual=None, limit=None, null_keys=None, percentage=None, missing=None):
        return F.struct(
            F.lit(code).alias("code"),
            passed.alias("passed"),
            (F.lit(None) if actual is None else actual).cast("double").alias("actual"),
            (F.lit(None) if limit is None else F.lit(limit)).cast("double").alias("limit"),
            (F.lit(None) if null_keys is None else null_keys).cast("bigint").alias("null_keys"),
            (F.lit(None) if percentage is None else percentage).cast("double").alias("percentage"),
            (F.lit(None) if missing is None else missing).cast("array<string>").alias("missing_columns"),
        )

    checks = [check("NON_EMPTY", n >= 1, n, 1)]
    checks.append(
        check(
            "REQUIRED_COLUMNS",
            F.lit(not missing_cols),
            missing=F.array(*[F.lit(c) for c in missing_cols]) if missing_cols else F.array().cast("array<string>"),
        )
    )
    if key:
        actual = pct(F.col("no_key"))
        checks.append(
            check("COUNTRY_KEY", actual <= thresholds.max_unresolved_pct, actual, thresholds.max_unresolved_pct, F.col("null_key"))
        )
        surplus = n - F.col("keys")
        share = F.when(empty, F.lit(0.0)).otherwise(surplus * 100.0 / n)
        checks.append(
            check("NO_DUPLICATES", share <= thresholds.max_duplicate_pct, surplus, thresholds.max_duplicate_pct, percentage=share)
        )
    else:
        checks.append(check("COUNTRY_KEY", F.lit(False), None, thresholds.max_unresolved_pct))
    for c in CANONICAL_COLUMNS:
        if c in has:
            actual = pct(F.col(f"miss_{c}"))
            checks.append(check(f"MISSING_{c.upper()}", actual <= thresholds.max_missing_pct, actual, thresholds.max_missing_pct))
    for c in VALUE_COLUMNS:
        if c in has:
            numeric = isinstance(table.schema[c].dataType, T.NumericType)
            checks.append(check(f"DTYPE_{c.upper()}", F.lit(numeric)))
    for c in RANGE_COLUMNS:
        if c in has:
            bad = F.col(f"bad_{c}")
            checks.append(check(f"RANGE_{c.upper()}", bad == 0, bad, 0))

    numbered = F.array(*[F.struct(F.lit(i + 1).alias("position"), ch.alias("c")) for i, ch in enumerate(checks)])
    return totals.select(*group, F.inline(numbered)).select(*group, "position", "c.*")


def gate_status(checks: DataFrame, group: list[str] = ()) -> DataFrame:
    """Per group: PASS when every check passes, counts and the failed codes in check order."""
    return checks.groupBy(*group).agg(
        F.when(F.bool_and("passed"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.count_if("passed").cast("int").alias("checks_passed"),
        F.count_if(~F.col("passed")).cast("int").alias("checks_failed"),
        F.array_sort(F.collect_list(F.when(~F.col("passed"), F.struct("position", "code")))).alias("_f"),
    ).select(*group, "status", "checks_passed", "checks_failed", F.transform("_f", lambda x: x["code"]).alias("failed_codes"))


def validation_gate(table: DataFrame, thresholds: Thresholds = Thresholds(), ranges: Ranges = Ranges()) -> DataFrame:
    """The nineteen checks of one table with the overall status in every row."""
    checks = validation_checks(table, (), thresholds, ranges)
    status = gate_status(checks).select("status")
    return checks.crossJoin(status).select(
        F.col("position").cast("int").alias("position"),
        "code",
        "passed",
        F.when(F.col("code").startswith("DTYPE_") | (F.col("code") == "REQUIRED_COLUMNS"), F.lit(None).cast("double"))
        .otherwise(F.col("actual"))
        .alias("actual"),
        "status",
    )
