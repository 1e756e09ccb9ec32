"""Jobs over canonical tables stored by earlier runs (``published_output``).

Every stored run is checked in one grouped pass: the validation gate is
computed per ``run_id`` by the same two-level aggregation the live gate uses,
so auditing thousands of runs costs one scan and one shuffle of partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CANONICAL_COLUMNS, Thresholds
from ..functions import nan_to_null
from ..operators.dedup import duplicate_stats as _duplicate_stats
from ..operators.ordering import with_position
from ..operators.validation import gate_status, validation_checks
from ..sources.tables import SourceSpec, read_table
from .harmonize import Harmonization

RUN_COLUMNS = ("run_id", "published_at")


def stored_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_output")


def run_checks(stored: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """The nineteen checks for every stored run (``run_id`` plus the check columns)."""
    return validation_checks(stored.drop("published_at"), ["run_id"], thresholds)


def newest_run(stored: DataFrame) -> DataFrame:
    """One row: the run with the greatest ``published_at``, ties to the greater ``run_id``."""
    return stored.agg(F.max_by("run_id", F.struct("published_at", "run_id")).alias("run_id"))


def newest_rows(stored: DataFrame) -> DataFrame:
    return stored.join(F.broadcast(newest_run(stored)), "run_id", "left_semi")


def finalize_types(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows coerced to final types: upper-case key ('NAN' as NULL), NaN metrics as NULL."""
    s = stored_runs(spark, folder)
    key = F.upper("country_name")
    return s.select(
        "run_id",
        F.when(key != "NAN", key).alias("country_name"),
        "iso_alpha2",
        "iso_alpha3",
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in ("gdp", "population")],
        F.col("year").cast("bigint").alias("year"),
        nan_to_null(F.col("life_expectancy").cast("double")).alias("life_expectancy"),
    )


def duplicate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (run_id, country_name) keys over all stored rows."""
    return _duplicate_stats(stored_runs(spark, folder), ["run_id", "country_name"])


def _by_code(spark, folder, codes) -> DataFrame:
    checks = run_checks(stored_runs(spark, folder))
    return checks.filter(F.col("code").isin(list(codes)) if isinstance(codes, (list, tuple)) else F.col("code").startswith(codes))


def check_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """NON_EMPTY per stored run."""
    return _by_code(spark, folder, ["NON_EMPTY"]).select("run_id", "code", "passed", "actual", "limit")


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """REQUIRED_COLUMNS of the stored table's schema."""
    present = [c for c in stored_runs(spark, folder).columns if c not in RUN_COLUMNS]
    missing = [c for c in CANONICAL_COLUMNS if c not in present]
    return spark.range(1).select(
        F.lit("REQUIRED_COLUMNS").alias("code"),
        F.lit(not missing).alias("passed"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
    )


def check_key_populated(spark: SparkSession, folder: str) -> DataFrame:
    """COUNTRY_KEY per stored run, with the count of NULL keys."""
    return _by_code(spark, folder, ["COUNTRY_KEY"]).select("run_id", "code", "passed", "actual", "limit", "null_keys")


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NO_DUPLICATES per stored run: surplus rows and their percentage."""
    return _by_code(spark, folder, ["NO_DUPLICATES"]).select("run_id", "code", "passed", "actual", "percentage", "limit")


def check_missing_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """MISSING_<COLUMN> per stored run and canonical column."""
    return _by_code(spark, folder, "MISSING_").select("run_id", "code", "passed", "actual", "limit")


def check_numeric_types(spark: SparkSession, folder: str) -> DataFrame:
    """DTYPE_<COLUMN> of the stored table's schema."""
    from pyspark.sql import types as T

    s = stored_runs(spark, folder)
    rows = [
        (f"DTYPE_{c.upper()}", isinstance(s.schema[c].dataType, T.NumericType))
        for c in ("gdp", "population", "year", "life_expectancy")
        if c in s.columns
    ]
    return spark.createDataFrame(rows, "code string, passed boolean")


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """RANGE_<COLUMN> per stored run: values outside their bounds."""
    return _by_code(spark, folder, "RANGE_").select("run_id", "code", "passed", "actual")


def audit_stored_output(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen checks on the newest stored run, in check order."""
    rows = newest_rows(stored_runs(spark, folder))
    return run_checks(rows).orderBy("position").select("run_id", "code", "passed", "actual", "limit")


def audit_published_runs(spark: SparkSession, folder: str) -> DataFrame:
    """PASS or FAIL for every stored run, with the failed check codes."""
    s = stored_runs(spark, folder)
    status = gate_status(run_checks(s), ["run_id"])
    published = s.groupBy("run_id").agg(F.max("published_at").alias("published_at"))
    return status.join(published, "run_id").select(
        "run_id", "published_at", "status", "checks_passed", "checks_failed", "failed_codes"
    )


def file_order(located: DataFrame, name: str = "_file_order") -> DataFrame:
    """Turn ``_path`` and ``_pos`` into a bigint that orders rows as stored: by file, then by row within the file."""
    files = with_position(located.select("_path").distinct(), [F.asc("_path")], "_file")
    return located.join(files, "_path").withColumn(name, F.shiftleft("_file", 40) + F.col("_pos")).drop("_path", "_pos", "_file")


STORED_SOURCE = SourceSpec(
    "published_output",
    0,
    "country_name",
    {"gdp": "gdp", "population": "population", "year": "year", "life_expectancy": "life_expectancy"},
    order="_file_order",
)


def reharmonize_published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored run fed back in as a source and harmonized again, codes re-resolved."""
    located = stored_runs(spark, folder).select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_pos"))
    rows = file_order(newest_rows(located)).select(
        "_file_order", "country_name", "gdp", "population", "year", "life_expectancy"
    )
    aliases = read_table(spark, folder, "country_aliases")
    return Harmonization([(STORED_SOURCE, rows)], aliases).canonical


CHANGE_FIELDS = ("gdp", "population", "year", "life_expectancy")


def published_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each stored run changed against the run before it, by time of storage.

    One row per country that was added or removed, or that a run holds more
    than once (``ambiguous``), with the field ``*``; otherwise one row per value
    that differs. A missing country name is '', NaN is NULL.
    """
    stored = stored_runs(spark, folder)
    runs = with_position(stored.groupBy("run_id").agg(F.max("published_at").alias("published_at")), [F.asc("published_at"), F.asc("run_id")], "_at")
    steps = runs.select("run_id", "_at").join(runs.select(F.col("run_id").alias("previous_run_id"), (F.col("_at") + 1).alias("_at")), "_at").drop("_at")
    values = [F.first(nan_to_null(F.col(c).cast("double"))).alias(c) for c in CHANGE_FIELDS]
    held = stored.groupBy("run_id", F.coalesce("country_name", F.lit("")).alias("country_name")).agg(F.count(F.lit(1)).alias("n"), *values)
    row = F.struct("n", *CHANGE_FIELDS)
    sides = held.join(steps, "run_id").select("run_id", "previous_run_id", "country_name", row.alias("new"), F.lit(None).alias("old")).unionByName(
        held.withColumnRenamed("run_id", "previous_run_id").join(steps, "previous_run_id").select("run_id", "previous_run_id", "country_name", F.lit(None).alias("new"), row.alias("old"))
    )
    both = sides.groupBy("run_id", "previous_run_id", "country_name").agg(F.max("new").alias("new"), F.max("old").alias("old"))

    def change(field: str, kind: str, old, new):
        return F.struct(F.lit(field).alias("field"), F.lit(kind).alias("change"), old.cast("double").alias("old_value"), new.cast("double").alias("new_value"))

    none = F.lit(None)
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), change(c, "changed", F.col(f"old.{c}"), F.col(f"new.{c}"))) for c in CHANGE_FIELDS]
    changes = (
        F.when(F.col("old").isNull(), F.array(change("*", "added", none, none)))
        .when(F.col("new").isNull(), F.array(change("*", "removed", none, none)))
        .when((F.col("old.n") > 1) | (F.col("new.n") > 1), F.array(change("*", "ambiguous", none, none)))
        .otherwise(F.array_compact(F.array(*differing)))
    )
    return both.select("run_id", "previous_run_id", "country_name", F.inline(changes))
