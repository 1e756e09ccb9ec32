"""CSV files read from their paths, however large they are.

Spark reads a large file in splits, and a split may start inside a quoted cell. Two
short passes therefore look at the splits of large files first: one finds the
dialect, the other parses each split under both assumptions and reports how many
records it holds either way. With these numbers, one small entry per split, every
split knows how it starts and which line number comes first. A record that crosses
splits is handed on in parts and put together at the end. Files that fit into
one split need a single pass.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import NULL_TOKENS
from ..functions import null_tokens_to_null
from .uploads import BOM, DELIMITERS, SNIFF_BYTES, csv_records, parse_file

STEP = 4096
LINES = "path string, owner bigint, part bigint, row_index bigint, column_names array<string>, cells array<string>, text string, malformed bigint, reason string"
_KINDS = {"string": pa.string(), "bigint": pa.int64(), "array<string>": pa.list_(pa.string())}
_SCHEMA = pa.schema([(name, _KINDS[kind]) for name, kind in (field.split() for field in LINES.split(", "))])


@dataclass(frozen=True)
class Dialect:
    """How a file is written; what is None is detected."""

    delimiter: str | None = None
    encoding: str | None = None


@dataclass
class _Split:
    """What a task has to know about its split of a large file.

    ``first`` is the number of the next line that is kept. A split that starts
    within a record knows the split that the record began in and its number.
    """

    dialect: Dialect
    header: list[str]
    first: int = 0
    owner: int | None = None
    before: int = 0


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """The lines of each split that a task reads, with the split's (path, start, length, size of the file)."""
    names = ("path", "start", "length", "size", "line")
    rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in names), strict=True))
    for key, run in groupby(rows, key=itemgetter(0, 1, 2, 3)):
        yield key, (row[4] for row in run)


def _records(lines: Iterable[bytes], dialect: Dialect, inside: bool) -> Iterator[tuple[list[str], list[str], bool]]:
    """Fields and raw lines of every record, and whether it ends in these lines. ``inside`` starts within a quoted cell."""
    raw, ended = [], False

    def texts() -> Iterator[str]:
        nonlocal ended
        quote = '"' if inside else ""
        for line in lines:
            text = line.decode(dialect.encoding) + "\n"
            # A line may itself hold old line breaks; the reader wants them apart.
            for piece in io.StringIO(text, newline="") if "\r" in text[:-2] else (text,):
                raw.append(piece)
                yield quote + piece
                quote = ""
        ended = True

    csv.field_size_limit(2**31 - 1)
    for fields in csv.reader(texts(), delimiter=dialect.delimiter, skipinitialspace=True):
        if fields:
            yield fields, list(raw), not ended
        raw.clear()


def _counts(head: bytes) -> list[int]:
    return [head.count(d.encode()) for d, _ in DELIMITERS]


def _delimiter(counts: list[int]) -> str:
    return DELIMITERS[counts.index(max(counts))][0]


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split its bytes, whether they are UTF-8, and the delimiters at its start, with and without a byte-order mark before it."""
    for (path, start, _, size), lines in _runs(batches):
        head, total, utf8 = b"", 0, True
        for line in lines:
            total, utf8 = total + len(line) + 1, utf8 and _is_utf8(line)
            head += line + b"\n" if len(head) < SNIFF_BYTES else b""
        counts = _counts(head[:SNIFF_BYTES]), _counts(head[: SNIFF_BYTES - len(BOM)])
        yield pa.RecordBatch.from_pylist([{"path": path, "size": size, "total": total, "utf8": utf8, "start": start, "counts": counts[0], "marked": counts[1]}])


def _outline(dialects: dict[str, Dialect]):
    """Per split, whether it starts outside or inside a quoted cell: how many records have how many fields.

    ``first`` has the fields of the record that the split starts in, ``open`` those of
    the record that its end cuts; both are 0 where that is the same record.
    """
    side = pa.struct([("fields", pa.list_(pa.int64())), ("records", pa.list_(pa.int64())), ("first", pa.int64()), ("open", pa.int64())])
    schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("header", pa.list_(pa.string())), ("outside", side), ("inside", side)])

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, start, *_), lines in _runs(batches):
            lines, found = list(lines), {"path": path, "start": start}
            for name in ("outside", "inside"):
                sizes, first, cut = Counter(), None, None
                for at, (fields, _, whole) in enumerate(_records(lines, dialects[path], name == "inside")):
                    if start == at == 0 and name == "outside" and whole:
                        found["header"] = fields
                    if name == "inside" and at == 0:
                        first, cut = len(fields), None if whole else 0
                    elif whole:
                        sizes[len(fields)] += 1
                    else:
                        cut = len(fields)
                found[name] = {"fields": list(sizes), "records": list(sizes.values()), "first": first, "open": cut}
            yield pa.RecordBatch.from_pylist([found], schema)

    return outline


_SIDE = "struct<fields: array<bigint>, records: array<bigint>, first: bigint, open: bigint>"


def _chain(outlines: list, dialect: Dialect) -> dict[int, _Split]:
    """Follow the splits of a file in order, so that each knows its state and its line numbers."""
    header = outlines[0]["header"] or []
    # The header is line -1, so the first data line is line 0.
    splits, line, owner, fields = {}, -1, None, 0
    for outline in outlines:
        split = splits[outline["start"]] = _Split(dialect, header, owner=owner, before=line)
        side = outline["outside" if owner is None else "inside"]
        if owner is not None:
            fields += side["first"] - 1
            if side["open"] == 0:
                continue
            line += fields <= len(header)
        split.first = line
        line += sum(n for size, n in zip(side["fields"], side["records"], strict=True) if size <= len(header))
        owner, fields = (outline["start"], side["open"]) if side["open"] else (None, 0)
    return splits


def _whole_file(path: str, lines: list[bytes], size: int, stated: Dialect) -> Iterator[tuple]:
    """The lines of a file that lies in one split, and a row with its long lines or the reason why it has none."""
    content = b"\n".join(lines)
    # The scan leaves out the byte-order mark and the last line break.
    has_bom, ended = size - len(content) >= len(BOM), (size - len(content)) % len(BOM)
    content = (BOM if has_bom else b"") + content + b"\n" * ended
    encoding = stated.encoding or ("utf-8" if _is_utf8(content) else "latin-1")
    header, rows, _, malformed, _, reason = parse_file(content, has_bom, encoding, stated.delimiter or _delimiter(_counts(content[:SNIFF_BYTES])))
    yield from ((path, None, None, at, header, cells, None, None, None) for at, cells in enumerate(rows))
    if reason or malformed:
        yield path, None, None, None, header, None, None, malformed, reason


def _part_of_file(path: str, start: int, lines: Iterator[bytes], split: _Split) -> Iterator[tuple]:
    """The lines that lie in this split whole, and the text of those that its borders cut."""
    line, malformed, inside = split.first, 0, split.owner is not None
    for at, (fields, raw, whole) in enumerate(_records(lines, split.dialect, inside)):
        if inside and at == 0:
            yield path, split.owner, start, split.before, split.header, None, "".join(raw), None, None
        elif not whole:
            yield path, start, start, line, split.header, None, "".join(raw), None, None
        elif len(fields) > len(split.header):
            malformed += 1
        else:
            if line >= 0:
                yield path, None, None, line, split.header, fields, None, None, None
            line += 1
    if malformed:
        yield path, None, None, None, split.header, None, None, malformed, None


def _parse(splits: dict[tuple[str, int], _Split], stated: dict[str, Dialect], cut: bool = False):
    """The lines of all splits; with ``cut`` only the parts of those that borders of splits cut."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, start, length, size), lines in _runs(batches):
            if length == size:
                rows = _whole_file(path, list(lines), size, _stated(stated, path))
            else:
                rows = _part_of_file(path, start, lines, splits[path, start])
            rows = (row for row in rows if row[6] is not None) if cut else rows
            while some := list(islice(rows, STEP)):
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some, strict=True), _SCHEMA.types, strict=True)], schema=_SCHEMA)

    return parse


def _stated(stated: dict[str, Dialect], path: str) -> Dialect:
    return stated.get(unquote(path.rsplit("/", 1)[-1]), Dialect())


def _join_parts(delimiters: dict[str, str]):
    """One line from the parts of a record that several splits hold."""

    def join(parts: pa.Table) -> pa.Table:
        rows = sorted(parts.to_pylist(), key=itemgetter("part"))
        text = "".join(row["text"] for row in rows)
        cells = next(csv_records(io.StringIO(text, newline=""), delimiters[rows[0]["path"]]))
        kept = len(cells) <= len(rows[0]["column_names"])
        line = rows[0] | {"owner": None, "part": None, "text": None} | ({"cells": cells} if kept else {"row_index": None, "malformed": 1})
        return pa.Table.from_pylist([line], parts.schema)

    return join


@dataclass
class CsvFiles:
    """``lines`` of all files (path, file_name, row_index, column_names, cells) and one row per file in ``manifest``."""

    lines: DataFrame
    manifest: DataFrame

    @property
    def cells(self) -> DataFrame:
        """``file_name, row_index, column_pos, column_name, value``; missing cells and null tokens are NULL."""
        cells = self.lines.select("file_name", "row_index", "cells", F.posexplode("column_names").alias("column_pos", "column_name"))
        value = null_tokens_to_null(F.get("cells", "column_pos"), NULL_TOKENS)
        return cells.select("file_name", "row_index", "column_pos", "column_name", value.alias("value"))


def read_csv_files(spark: SparkSession, paths: list[str], dialects: dict[str, Dialect] | None = None, limit: int | None = None) -> CsvFiles:
    """Read CSV files of any size and layout.

    ``dialects`` states how files are written, by file name; the rest is detected.
    ``limit`` keeps only the first data lines of each file. Lines with more cells than
    the header are left out and counted. A path that does not exist raises an
    error; a file without usable lines is reported with status 'error'.
    """
    stated = dialects or {}
    meta = {"path": "file_path", "start": "file_block_start", "length": "file_block_length", "size": "file_size"}
    scan = spark.read.option("lineSep", "\n").text(paths).select(F.col("value").cast("binary").alias("line"), *[F.col(f"_metadata.{m}").alias(n) for n, m in meta.items()])
    # Smaller files are never split. The size of splits depends on all files of a scan, so larger
    # ones have a scan of their own: every pass sees the same splits, and small files make them no larger.
    least = min(_bytes(spark.conf.get(f"spark.sql.files.{name}")) for name in ("openCostInBytes", "maxPartitionBytes"))
    small, larger = scan.where(F.col("size") <= least), scan.where(F.col("size") > least)
    large = larger.where(F.col("length") < F.col("size"))

    surveyed = large.mapInArrow(_survey, "path string, size bigint, total bigint, utf8 boolean, start bigint, counts array<bigint>, marked array<bigint>").collect()
    found = {path: _common_dialect(rows, _stated(stated, path)) for path, rows in _by_path(surveyed)}
    outlines = large.mapInArrow(_outline(found), f"path string, start bigint, header array<string>, outside {_SIDE}, inside {_SIDE}").collect() if found else []
    splits = {(path, start): split for path, rows in _by_path(outlines) for start, split in _chain(rows, found[path]).items()}

    rows = small.unionAll(larger).mapInArrow(_parse(splits, stated), LINES)
    if splits:
        cut = large.mapInArrow(_parse(splits, stated, cut=True), LINES)
        whole = cut.groupBy("path", "owner").applyInArrow(_join_parts({path: dialect.delimiter for path, dialect in found.items()}), LINES)
        rows = rows.where("text is null").unionByName(whole)

    name = F.url_decode(F.replace(F.element_at(F.split("path", "/"), -1), F.lit("+"), F.lit("%2B")))
    # The scan skips empty files, so the driver's list of files names them.
    listed = [(re.sub("^file:/+", "file:/", path),) for path in scan.inputFiles()]
    files = spark.createDataFrame(listed, "path string").withColumn("file_name", name)
    kept = rows.where("row_index >= 0").select("path", "row_index", "column_names", "cells")
    counts = rows.groupBy("path").agg(
        F.count_if(F.col("row_index") >= 0).alias("row_count"), F.coalesce(F.sum("malformed"), F.lit(0)).alias("malformed_rows"), F.max("reason").alias("_reason"))
    usable = F.coalesce("row_count", F.lit(0)) > 0
    manifest = files.join(counts, "path", "left").select(
        "path", "file_name", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("malformed_rows", F.lit(0)).alias("malformed_rows"),
        F.when(usable, F.lit("ok")).otherwise(F.lit("error")).alias("status"), F.when(~usable, F.coalesce("_reason", F.when(F.col("row_count").isNull(), F.lit("empty content")), F.lit("no data line fits the header"))).alias("reason"))
    lines = kept.select("path", name.alias("file_name"), "row_index", "column_names", "cells")
    return CsvFiles(lines if limit is None else lines.where(F.col("row_index") < limit), manifest)


def _by_path(rows: list) -> Iterator[tuple[str, list]]:
    """Rows of splits by file, in the order of the splits."""
    for path, group in groupby(sorted(rows, key=itemgetter("path", "start")), key=itemgetter("path")):
        yield path, list(group)


def _common_dialect(rows: list, stated: Dialect) -> Dialect:
    """The dialect of a large file from the survey of its splits."""
    marked = rows[0]["size"] - sum(row["total"] for row in rows) >= len(BOM) - 1
    encoding = "utf-8" if all(row["utf8"] for row in rows) else "latin-1"
    return Dialect(stated.delimiter or _delimiter(rows[0]["marked" if marked else "counts"]), stated.encoding or encoding)


def _bytes(text: str) -> int:
    """A size such as '128m' in bytes."""
    number, unit = re.fullmatch(r"(\d+)([a-z]?)b?", text.strip().lower()).groups()
    return int(number) << {"": 0, "b": 0, "k": 10, "m": 20, "g": 30, "t": 40}[unit]
