"""The intake stream: restart without loss or repeats, and the same manifest as the batch intake."""

import datetime
import os

from pyspark.sql import functions as F

from concordia.sources.uploads import manifest, parse_uploads
from concordia.streaming.intake_stream import UPLOAD_SCHEMA, read_manifest, read_output, start_intake, write_batch

# Invented upload files; two arrive late with older upload times.
FILES = [
    (1, b"Country,GDP\nUSA,1\n", datetime.datetime(2025, 3, 1)),
    (2, b"Nation;Year\nIndia;2020\nBrasil;2021\n", datetime.datetime(2025, 3, 2)),
    (3, b"", datetime.datetime(2025, 1, 1)),
    (4, b"Country\tpop\nGermany\t83\n", datetime.datetime(2024, 12, 31)),
]


def _land(spark, folder, rows, name):
    df = spark.createDataFrame(
        [(fid, 1, f"f{fid}.csv", when, bytearray(content)) for fid, content, when in rows], UPLOAD_SCHEMA
    )
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_restart_neither_loses_nor_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(spark, landing, FILES[:2], "part1")
    q = start_intake(spark, os.path.join(landing, "*"), out, ckpt)
    q.awaitTermination()
    first = read_manifest(spark, out).count()
    _land(spark, landing, FILES[2:], "part2")
    q = start_intake(spark, os.path.join(landing, "*"), out, ckpt)
    q.awaitTermination()
    q = start_intake(spark, os.path.join(landing, "*"), out, ckpt)
    q.awaitTermination()
    streamed = read_manifest(spark, out)
    assert first == 2
    assert streamed.count() == 4
    assert streamed.select("file_id").distinct().count() == 4
    raw = spark.read.schema(UPLOAD_SCHEMA).parquet(os.path.join(landing, "*"))
    batch = manifest(parse_uploads(raw))
    cols = batch.columns
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.collect()))
    cells = read_output(spark, out, "cells")
    assert cells.groupBy("file_id", "row_index", "column_pos").count().filter(F.col("count") > 1).count() == 0


def test_replayed_batch_is_skipped_and_unfinished_attempts_are_invisible(spark, scratch):
    out = os.path.join(scratch, "out")
    rows = [(fid, 1, f"f{fid}.csv", when, bytearray(content)) for fid, content, when in FILES]
    batch = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    write_batch(batch.filter("file_id = 1"), 0, out)
    write_batch(batch.filter("file_id = 1"), 0, out)
    # An attempt that stopped before its commit marker was written.
    batch.filter("file_id = 2").write.parquet(os.path.join(out, "manifest", "batch=1", "attempt=unfinished"))
    m = read_manifest(spark, out)
    assert [r["file_id"] for r in m.collect()] == [1]


def test_stream_takes_a_table_stored_as_a_folder_like_the_batch_intake(spark, data_dir, scratch):
    from concordia.plans.upload_jobs import source_manifest
    from concordia.streaming.intake_stream import upload_intake_stream

    files = spark.read.parquet(f"{data_dir}/sf0.001/source_files.parquet")
    files.repartition(3).write.parquet(f"{scratch}/tables/source_files.parquet")
    expected = {r.file_id: r.row_count for r in source_manifest(spark, f"{data_dir}/sf0.001").collect()}
    for folder in (f"{scratch}/tables", f"{data_dir}/sf0.001"):
        assert {r.file_id: r.row_count for r in upload_intake_stream(spark, folder).collect()} == expected


def test_half_written_commit_marker_is_superseded(spark, data_dir, scratch):
    import os

    from concordia.streaming.intake_stream import read_manifest, write_batch

    files = spark.read.parquet(f"{data_dir}/sf0.001/source_files.parquet")
    os.makedirs(f"{scratch}/_commits/batch=0/attempt=stopped/_temporary/0")
    write_batch(files, 0, scratch)
    write_batch(files, 0, scratch)
    assert read_manifest(spark, scratch).count() == files.count()
