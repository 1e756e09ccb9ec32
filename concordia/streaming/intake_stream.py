"""Continuous intake of uploaded files with Structured Streaming.

The upload table's folder is read as a file stream; each micro-batch is parsed
exactly like the batch intake and written with ``foreachBatch``. A batch writes
its cells, quarantine and manifest into a fresh attempt folder and then a
commit marker naming that attempt; readers only see committed attempts, and a
replayed batch whose marker exists is skipped. Together with the stream
checkpoint (the committed offsets) every manifest row and parsed cell lands
exactly once across stops and restarts, and nothing written earlier is ever
removed. Files that arrive late, with an older ``uploaded_at``, are simply
taken in: the manifest has one row per file and keeps no time-based state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.uploads import manifest, parse_uploads, upload_cells

UPLOAD_SCHEMA = "file_id bigint, workspace_id bigint, file_name string, uploaded_at timestamp, content binary"
OUTPUTS = ("cells", "quarantine", "manifest")


def _committed(spark: SparkSession, out: str) -> DataFrame | None:
    """(batch_id, attempt) of every complete commit marker; one that a stop left half written holds no row."""
    try:
        return spark.read.schema("batch_id bigint, attempt string").option("recursiveFileLookup", "true").json(os.path.join(out, "_commits"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Parse one micro-batch of uploads and write its outputs once, then mark the batch committed."""
    spark = batch.sparkSession
    done = _committed(spark, out)
    if done is not None and not done.filter(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = f"batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
    parsed = parse_uploads(batch)
    upload_cells(parsed).write.mode("errorifexists").parquet(os.path.join(out, "cells", attempt))
    parsed.filter(F.col("status") == "error").select("file_id", "file_name", "uploaded_at", "reason").write.mode(
        "errorifexists"
    ).parquet(os.path.join(out, "quarantine", attempt))
    manifest(parsed).write.mode("errorifexists").parquet(os.path.join(out, "manifest", attempt))
    spark.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string").write.mode("errorifexists").json(
        os.path.join(out, "_commits", attempt)
    )


def start_intake(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    files_per_batch: int = 1,
    once: bool = True,
):
    """Start the intake stream over the upload files in folder ``source`` whose names match ``pattern``."""
    stream = (
        spark.readStream.schema(UPLOAD_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    writer = stream.writeStream.foreachBatch(lambda df, i: write_batch(df, i, out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_output(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """One output (cells, quarantine or manifest) over all committed batch attempts."""
    commits = _committed(spark, out)
    if commits is None:
        return None
    attempts = [r["attempt"] for r in commits.select("attempt").collect()]
    if not attempts:
        return None
    return spark.read.parquet(*[os.path.join(out, name, a) for a in attempts])


def read_manifest(spark: SparkSession, out: str) -> DataFrame:
    """The manifest of every committed batch, one row per file."""
    m = read_output(spark, out, "manifest")
    if m is None:
        return spark.createDataFrame(
            [], "file_id bigint, encoding string, delimiter string, row_count bigint, column_names array<string>, "
            "malformed_rows bigint, status string"
        )
    return m.groupBy("file_id").agg(
        *[F.first(c).alias(c) for c in ("encoding", "delimiter", "row_count", "column_names", "malformed_rows", "status")]
    )


def upload_intake_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Consume every uploaded file through the intake stream and return the resulting manifest."""
    from ..plans.upload_jobs import new_run_folder

    run = out or new_run_folder(spark, "intake-stream")
    query = start_intake(
        spark, os.path.join(folder, "source_files.parquet*"), os.path.join(run, "data"), os.path.join(run, "checkpoint")
    )
    query.awaitTermination()
    return read_manifest(spark, os.path.join(run, "data"))
