"""The harmonized table of a delivery folder, kept current while files arrive.

The state is the first value of each country and field together with its place:
upload time, file and line. A micro-batch reduces its own files to the same form
and merges them in. The merge keeps the earliest place, so a late file still takes
its rank, and neither order, batching nor a repeated file changes the table.

Each batch writes a new version of state and table and then a marker that names
it. Readers follow the newest marker, so they always find a whole table. A stop
between the two leaves a version that nobody reads; the batch runs again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators import csv_files
from ..operators.entities import alias_dictionary, lookup_side
from ..sources.tables import read_table
from ..sources.uploads import parse_uploads

DELIVERY_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp, content binary"
QUARANTINE_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp, reason string"


class FolderTable:
    """The versions of one harmonized table below the folder ``out``."""

    def __init__(self, aliases: DataFrame, out: str):
        self.spark, self.aliases, self.out = aliases.sparkSession, aliases, out
        self.lookup = lookup_side(alias_dictionary(aliases))
        self.newest = self._newest()

    def _newest(self) -> tuple[int, str] | None:
        """Batch and version of the newest marker; one that a stop left half written holds no row."""
        markers = self.spark.read.schema("batch bigint, version string").option("recursiveFileLookup", "true")
        try:
            row = markers.json(os.path.join(self.out, "_versions")).selectExpr("max(struct(batch, version)) as m").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return tuple(row["m"]) if row["m"] else None

    def _read(self, name: str, schema: str | StructType) -> DataFrame:
        if self.newest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(os.path.join(self.out, name, self.newest[1]))

    def add(self, files: DataFrame, batch: int) -> None:
        """Merge a batch of files into the table; a batch that is already in it is skipped."""
        if self.newest and self.newest[0] >= batch:
            return
        version = f"batch={batch}-{uuid.uuid4().hex[:12]}"
        parsed = parse_uploads(files)
        found = csv_files.file_values(csv_files.clean_files(csv_files.find_columns(parsed), self.lookup))
        state = os.path.join(self.out, "state", version)
        merged = csv_files.first_values(self._read("state", csv_files.STATE).unionByName(found))
        merged.write.mode("errorifexists").parquet(state)
        stored = self.spark.read.schema(csv_files.STATE).parquet(state)
        csv_files.canonical_rows(stored, self.aliases).write.mode("errorifexists").parquet(os.path.join(self.out, "table", version))
        left_out = parsed.where("status = 'error'").select("file_id", "file_name", "uploaded_at", "reason")
        self._read("quarantine", QUARANTINE_SCHEMA).unionByName(left_out).dropDuplicates(["file_id"]).write.mode("errorifexists").parquet(os.path.join(self.out, "quarantine", version))
        marker = self.spark.createDataFrame([(batch, version)], "batch bigint, version string")
        marker.write.mode("errorifexists").json(os.path.join(self.out, "_versions", version))
        self.newest = batch, version

    @property
    def table(self) -> DataFrame:
        """The harmonized table after the newest whole batch."""
        empty = csv_files.canonical_rows(self.spark.createDataFrame([], csv_files.STATE), self.aliases)
        return self._read("table", empty.schema)

    @property
    def quarantine(self) -> DataFrame:
        """Files that could not be used, with the reason."""
        return self._read("quarantine", QUARANTINE_SCHEMA)


def follow_folder(table: FolderTable, source: str, checkpoint: str, files_per_batch: int = 1, once: bool = True):
    """Start the stream that merges the delivery files stored as Parquet under ``source`` into ``table``."""
    arriving = table.spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", "*.parquet").parquet(source)
    writer = arriving.writeStream.foreachBatch(table.add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start()


def harmonize_folder_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take in all delivery files as a stream and return the harmonized table."""
    from ..plans.upload_jobs import new_run_folder

    run = out or new_run_folder(spark, "folder-stream")
    table = FolderTable(read_table(spark, folder, "country_aliases"), os.path.join(run, "data"))
    follow_folder(table, os.path.join(folder, "delivery_files.parquet*"), os.path.join(run, "checkpoint")).awaitTermination()
    return table.table
