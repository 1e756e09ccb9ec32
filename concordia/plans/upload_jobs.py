"""Jobs over uploaded CSV files (``source_files``)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.schema import infer_key_column as _infer_key_column
from ..operators.schema import map_roles as _map_roles
from ..session import ensure_checkpoint_dir
from ..sources import uploads
from ..sources.tables import read_table, spread


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``concordia.output.dir`` if set, else under the checkpoint folder."""
    configured = spark.conf.get("concordia.output.dir", None)
    if configured:
        return configured
    return os.path.join(ensure_checkpoint_dir(spark), "outputs")


def new_run_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def parsed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.parse_uploads(spread(read_table(spark, folder, "source_files")))


def detect_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding and byte-order mark of every uploaded file."""
    return uploads.detect_dialect(read_table(spark, folder, "source_files")).select("file_id", "encoding", "has_bom")


def detect_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """Field delimiter of every uploaded file with the three counts."""
    return uploads.detect_dialect(read_table(spark, folder, "source_files")).select(
        "file_id", "delimiter", "commas", "semicolons", "tabs"
    )


def read_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Header-aligned cells of every usable uploaded file."""
    return uploads.upload_cells(parsed_uploads(spark, folder))


def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One metadata row per uploaded file, with its name and upload time; an unusable file counts no lines."""
    malformed = F.when(F.col("status") == "ok", F.col("malformed_rows")).otherwise(0).cast("bigint")
    return parsed_uploads(spark, folder).select(
        "file_id", "file_name", "uploaded_at", "encoding", "delimiter", "row_count", "column_names", malformed.alias("malformed_rows")
    )


def source_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """First data rows of every usable file, missing values shown as empty text."""
    cells = uploads.upload_cells(parsed_uploads(spark, folder))
    return cells.filter(F.col("row_index") < rows).withColumn("value", F.coalesce(F.col("value"), F.lit("")))


def write_intake(parsed: DataFrame, out: str) -> dict[str, str]:
    """Write parsed cells of usable files, the quarantine of unusable ones and the manifest under ``out``."""
    paths = {name: os.path.join(out, name) for name in ("cells", "quarantine", "manifest")}
    uploads.upload_cells(parsed).write.mode("errorifexists").parquet(paths["cells"])
    parsed.filter(F.col("status") == "error").select("file_id", "file_name", "uploaded_at", "reason").write.mode(
        "errorifexists"
    ).parquet(paths["quarantine"])
    uploads.manifest(parsed).write.mode("errorifexists").parquet(paths["manifest"])
    return paths


def upload_intake(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take in every uploaded file: write cells, quarantine and manifest, return the manifest as stored."""
    target = out or new_run_folder(spark, "intake")
    paths = write_intake(parsed_uploads(spark, folder), target)
    return spark.read.parquet(paths["manifest"])


def map_roles(spark: SparkSession, folder: str) -> DataFrame:
    """For each usable file, the header supplying each canonical role."""
    ok = parsed_uploads(spark, folder).filter(F.col("status") == "ok")
    return _map_roles(ok)


def infer_key_column(spark: SparkSession, folder: str) -> DataFrame:
    """For usable files without a country header, the column most likely holding labels."""
    parsed = parsed_uploads(spark, folder)
    ok = parsed.filter(F.col("status") == "ok")
    roles = _map_roles(ok).filter((F.col("role") == "country_name") & F.col("column_name").isNull())
    targets = ok.join(roles.select("file_id"), "file_id", "left_semi").select("file_id", "row_count")
    return _infer_key_column(uploads.upload_cells(parsed), targets)
