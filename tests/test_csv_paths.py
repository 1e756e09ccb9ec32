"""CSV files read by path, in one piece and in many small splits; all contents are made up for these tests."""

import csv
import io
import random

import pytest
from pyspark.errors import AnalysisException

from concordia.config import NULL_TOKENS
from concordia.sources.csv_paths import Dialect, read_csv_files


def plain_cells(text, delimiter):
    header, *rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, skipinitialspace=True) if r]
    rows = [r for r in rows if len(r) <= len(header)]
    return [(k, p, h, None if p >= len(r) or r[p] in NULL_TOKENS else r[p]) for k, r in enumerate(rows) for p, h in enumerate(header)]


def made_up_text(delimiter, newline, lines, seed):
    rng = random.Random(seed)
    out = [delimiter.join(["Country", "Näme", "Note"])]
    for k in range(lines):
        quoted = rng.choice(["a", 'say ""hi""', f"x{newline}y", f"{newline}{newline}", delimiter, " é "]) * rng.choice([1, 1, 1, 60])
        cells = [str(k), rng.choice(["", "NA", 'the 5 " pipe', " b "]), f'"{quoted}"', "surplus"]
        out += [delimiter.join(cells[: rng.choice([1, 2, 3, 3, 3, 3, 4])])] + [""] * (rng.random() < 0.1)
    return newline.join(out) + newline * (seed % 2)


@pytest.mark.parametrize("split", ["200b", "1500", "128m"])
def test_splits_change_nothing(spark, scratch, split):
    texts = {
        "plain one.csv": (made_up_text(",", "\n", 400, 1), ",", "utf-8"), "tabs+x.csv": (made_up_text("\t", "\r\n", 300, 2), "\t", "utf-8-sig"),
        "latin.csv": (made_up_text(";", "\n", 300, 3), ";", "latin-1"), "small.csv": ("a,b\n1,2", ",", "utf-8"),
        "stated.csv": ("a;b,c;d\n1;2,3;x\n" * 50, ",", "utf-8"), "empty.csv": ("", ",", "utf-8"), "header.csv": ("a,b\n", ",", "utf-8"), "long.csv": ("a\n1,2\n", ",", "utf-8"),
    }
    for name, (text, _, encoding) in texts.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(text.encode(encoding))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        files = read_csv_files(spark, [scratch], {"stated.csv": Dialect(delimiter=",")})
        found = sorted((tuple(r) for r in files.cells.collect()), key=lambda r: r[:3])
        manifest = {r.file_name: (r.row_count, r.malformed_rows, r.status, r.reason) for r in files.manifest.collect()}
        few = read_csv_files(spark, [f"{scratch}/plain one.csv"], limit=3).lines.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted(((name, *c) for name, (text, d, _) in texts.items() if text for c in plain_cells(text, d)), key=lambda r: r[:3])
    assert few == 3 and manifest["small.csv"] == (1, 0, "ok", None)
    assert manifest["empty.csv"] == (0, 0, "error", "empty content") and manifest["header.csv"] == (0, 0, "error", "header but no data lines")
    assert manifest["long.csv"] == (0, 1, "error", "no data line fits the header")
    for name in ("plain one.csv", "latin.csv"):
        text, delimiter, _ = texts[name]
        records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, skipinitialspace=True) if r]
        assert manifest[name][:2] == (sum(len(r) <= 3 for r in records) - 1, sum(len(r) > 3 for r in records))


def test_small_files_beside_a_large_one_change_nothing(spark, scratch):
    text = "a,b\n" + "".join(f'{k},"x\ny"\n' for k in range(3000))
    with open(f"{scratch}/large.csv", "w") as file:
        file.write(text)
    for k in range(400):
        with open(f"{scratch}/small{k}.csv", "w") as file:
            file.write("a,b\n1,2\n")
    names = {f"spark.sql.files.{name}": value for name, value in (("maxPartitionBytes", "1m"), ("openCostInBytes", "1000"))}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        lines = read_csv_files(spark, [scratch]).lines
        found = sorted((r.row_index, *r.cells) for r in lines.where("file_name = 'large.csv'").collect())
        count = lines.count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == [(k, str(k), "x\ny") for k in range(3000)] and count == 3400


def test_missing_path_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        read_csv_files(spark, [f"{scratch}/none.csv"])
