"""Intake of uploaded CSV files stored as bytes in a table (one row per file).

Encoding and delimiter are detected with expressions over the file's row; the
text is then split by the standard CSV reader inside Arrow batches. A file never
leaves its row until its cells are exploded, so intake has no shuffle and scales
with the number of files; the size of one file is bounded by the upload limit.
Files of any size are read from their paths, see ``csv_paths``.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import NULL_TOKENS

BOM = bytes([0xEF, 0xBB, 0xBF])
SNIFF_BYTES = 8192
# Field delimiters in tie-break order, with the regex that stands for each.
DELIMITERS = ((",", ","), (";", ";"), ("\t", r"\t"))


def _count(text: Column, ch: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))).cast("int")


def detect_dialect(files: DataFrame) -> DataFrame:
    """Add ``has_bom, encoding, commas, semicolons, tabs, delimiter`` to the uploaded files.

    ``encoding`` is 'utf-8' when the whole content is valid UTF-8 (a leading
    byte-order mark allowed), else 'latin-1'. The delimiter is the most frequent
    of comma, semicolon and tab in the first 8,192 bytes, ties in that order,
    comma when none occurs.
    """
    content = F.col("content")
    has_bom = F.substring(content, 1, 3) == F.lit(BOM)
    head = F.decode(F.substring(content, 1, SNIFF_BYTES), "ISO-8859-1")
    valid = F.expr("is_valid_utf8(cast(content as string))")
    out = files.select(
        "*",
        F.coalesce(has_bom, F.lit(False)).alias("has_bom"),
        F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
        _count(head, ",").alias("commas"),
        _count(head, ";").alias("semicolons"),
        _count(head, "\t").alias("tabs"),
    )
    c, s, t = F.col("commas"), F.col("semicolons"), F.col("tabs")
    delimiter = F.when((c >= s) & (c >= t), F.lit(",")).when(s >= t, F.lit(";")).otherwise(F.lit("\t"))
    return out.withColumn("delimiter", delimiter)


PARSED = (
    "column_names array<string>, rows array<array<string>>, row_count bigint, malformed_rows bigint, status string, reason string"
)
#: Bytes of content whose cells a task holds at once before it passes them on.
SLICE = 8 << 20


def csv_records(lines: Iterable[str], delimiter: str) -> Iterator[list[str]]:
    """Records of CSV text given in lines that keep their breaks; blank lines are skipped.

    A quote opens a quoted cell only at its start, after optional spaces. Line
    breaks and doubled quotes inside belong to the cell.
    """
    csv.field_size_limit(2**31 - 1)
    return (record for record in csv.reader(lines, delimiter=delimiter, skipinitialspace=True) if record)


def parse_file(content: bytes, has_bom: bool, encoding: str, delimiter: str) -> tuple:
    """Values of the ``PARSED`` columns for one file."""
    text = (content[3:] if has_bom else content).decode(encoding)
    records = list(csv_records(io.StringIO(text, newline=""), delimiter))
    header, data = (records[0], records[1:]) if records else ([], [])
    rows = [record for record in data if len(record) <= len(header)]
    reason = None
    if not rows:
        reason = "no data line fits the header" if data else "header but no data lines" if header else "no header" if content else "empty content"
    return header, rows, len(rows), len(data) - len(rows), "error" if reason else "ok", reason


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.list_(pa.string()), pa.list_(pa.list_(pa.string())), pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = ["column_names", "rows", "row_count", "malformed_rows", "status", "reason"]
    for batch in batches:
        kept, first, held, found = batch.drop_columns(["content"]), 0, 0, []
        dialect = [batch[c].to_pylist() for c in ("has_bom", "encoding", "delimiter")]
        for at, content in enumerate(batch["content"]):
            content = content.as_py() or b""
            found.append(parse_file(content, *(x[at] for x in dialect)))
            held += len(content)
            if held > SLICE or at + 1 == batch.num_rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), types, strict=True)]
                rest = kept.slice(first, len(found))
                yield pa.RecordBatch.from_arrays([*rest.columns, *columns], names=[*rest.schema.names, *names])
                first, held, found = at + 1, 0, []


def parse_uploads(files: DataFrame) -> DataFrame:
    """Decode and split every uploaded file, in place of its ``content``.

    Adds the dialect, ``column_names`` (header fields), ``rows`` (kept data lines
    as arrays of cell texts; short ones stay short), ``row_count``,
    ``malformed_rows`` (lines with more fields than the header), ``status``
    ('ok' or 'error') and ``reason``. Blank lines are ignored; the byte-order
    mark is removed before decoding. Filters on the results stay above the
    parse, so a file is split once.
    """
    files = files.drop("has_bom", "encoding", "commas", "semicolons", "tabs", "delimiter", *[f.split()[0] for f in PARSED.split(", ")])
    dialect = detect_dialect(files)
    kept = T.StructType([f for f in dialect.schema.fields if f.name != "content"])
    return dialect.mapInArrow(_parse, T.StructType([*kept.fields, *T.StructType.fromDDL(PARSED).fields]))


def manifest(parsed: DataFrame) -> DataFrame:
    """One metadata row per uploaded file."""
    return parsed.select(
        "file_id", "encoding", "delimiter", "row_count", "column_names", "malformed_rows", "status"
    )


def upload_cells(parsed: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Cells of every usable file: ``file_id, row_index, column_pos, column_name, value``.

    A short line gives NULL for the positions it lacks; a cell equal to a
    missing-value token (case matters) is NULL.
    """
    # Files with status 'error' carry no rows.
    lines = parsed.select("file_id", "column_names", F.posexplode("rows").alias("row_index", "_cells"))
    cells = lines.select(
        "file_id",
        F.col("row_index").cast("bigint").alias("row_index"),
        "_cells",
        F.posexplode("column_names").alias("column_pos", "column_name"),
    )
    value = F.try_element_at(F.col("_cells"), F.col("column_pos") + 1)
    return cells.select(
        "file_id",
        "row_index",
        F.col("column_pos").cast("int").alias("column_pos"),
        "column_name",
        F.when(~value.isin(list(tokens)), value).alias("value"),
    )
