"""Jobs over a delivery folder: CSV files of any layout, harmonized together.

The folder is a table with one file per row: ``file_id, file_name, uploaded_at,
content``. An earlier upload has priority over a later one.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import VALUE_COLUMNS
from ..operators import csv_files
from ..operators.entities import alias_dictionary, lookup_side
from ..operators.validation import gate_status, validation_checks, validation_gate
from ..session import materialize
from ..sources.tables import read_table, spread
from ..sources.uploads import parse_uploads
from .upload_jobs import new_run_folder


class FolderRun:
    """The results of one harmonization over delivered files, each computed when it is asked for."""

    def __init__(self, files: DataFrame, aliases: DataFrame):
        self.files, self.aliases = files, aliases

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_uploads(self.files)

    @cached_property
    def lookup(self) -> DataFrame:
        return lookup_side(alias_dictionary(self.aliases))

    @cached_property
    def found(self) -> DataFrame:
        return csv_files.find_columns(self.parsed)

    @cached_property
    def cleaned(self) -> DataFrame:
        return csv_files.clean_files(self.found, self.lookup)

    @cached_property
    def values(self) -> DataFrame:
        """A row per file, country and field, stored because the table, the conflicts and the origins all start from it."""
        return materialize(csv_files.file_values(self.cleaned))

    @cached_property
    def canonical(self) -> DataFrame:
        return materialize(csv_files.canonical_rows(csv_files.first_values(self.values), self.aliases))

    def reports(self) -> dict[str, DataFrame]:
        """The run's reports by name; ``status`` follows the validation."""
        checks = validation_checks(self.canonical)
        return {
            "left_out": self.parsed.where("status = 'error'").select("file_id", "file_name", "uploaded_at", "reason"),
            "lineage": csv_files.file_events(self.found, self.cleaned),
            "conflicts": csv_files.file_conflicts(self.values, csv_files.first_values(self.values)),
            "quality": csv_files.file_quality(self.parsed, self.lookup),
            "validation": validation_gate(self.canonical),
            "status": gate_status(checks),
        }


def _run(spark: SparkSession, folder: str) -> FolderRun:
    return FolderRun(spread(read_table(spark, folder, "delivery_files")), read_table(spark, folder, "country_aliases"))


def harmonize_csv_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One trusted row per country from all usable files; writes the table and the run's reports, and returns the table as stored."""
    run, target = _run(spark, folder), out or new_run_folder(spark, "folder")
    run.canonical.write.mode("errorifexists").parquet(os.path.join(target, "canonical"))
    for name, report in run.reports().items():
        report.write.mode("errorifexists").json(os.path.join(target, name))
    return spark.read.parquet(os.path.join(target, "canonical"))


def csv_folder_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quality score of every usable file, with deductions and issues."""
    run = _run(spark, folder)
    return csv_files.file_quality(run.parsed, run.lookup)


def trace_harmonized_values(spark: SparkSession, folder: str) -> DataFrame:
    """For every value of the harmonized folder the cell it came from, and what would replace it without that file."""
    run = _run(spark, folder)
    chosen = csv_files.first_two(run.values.where(F.col("field").isin(*VALUE_COLUMNS))).select(
        "country_name", "field", "value", "place.file_id", "place.row_index", F.col("next_value").alias("fallback_value"), F.col("next_place.file_id").alias("fallback_file_id"))
    cells = [F.struct(F.lit(c).alias("field"), F.col(f"{c}_header").alias("column_name"), F.col(f"{c}_text").alias("raw_value")) for c in VALUE_COLUMNS]
    raw = run.cleaned.select("file_id", "row_index", F.inline(F.array(*cells)))
    return chosen.join(raw, ["file_id", "row_index", "field"]).select(
        "country_name", "field", "value", "file_id", "row_index", "column_name", "raw_value", "fallback_value", "fallback_file_id")
