"""Uploaded CSV intake: dialect detection, parsing, manifest, header roles, key inference."""

import datetime

import pytest
from pyspark.sql import functions as F

from concordia.operators.schema import infer_key_column, map_roles
from concordia.sources.uploads import detect_dialect, parse_uploads, upload_cells

# Small invented upload files covering each dialect and the awkward cases.
FILES = {
    1: "﻿Country;GDP;Year\nUSA;1,5;2020\nGermany;2;2021\n".encode("utf-8"),
    2: "Nation\tpop\nBrasil\t212\nÍndia\t1400\n".encode("latin-1"),
    3: b"Country,GDP,LE\nUSA,1\nGermany,2,70,extra\n\nIndia,\"1,324\",  n/a\r\n",
    4: b"Country,GDP\n",
    5: b"",
    6: b"code,value\nUS,1\nDE,2\nIN,3\n",
    7: b"Country,Sales\n\"a \"\"quoted\"\" name\", 5\n",
}


@pytest.fixture(scope="module")
def files(spark):
    when = datetime.datetime(2025, 1, 1)
    rows = [(k, 1, f"f{k}.csv", when, bytearray(v)) for k, v in FILES.items()]
    return spark.createDataFrame(rows, "file_id bigint, workspace_id bigint, file_name string, uploaded_at timestamp, content binary")


@pytest.fixture(scope="module")
def parsed(files):
    return {r["file_id"]: r for r in parse_uploads(files).collect()}


def test_dialects(files):
    d = {r["file_id"]: (r["encoding"], r["has_bom"], r["delimiter"]) for r in detect_dialect(files).collect()}
    assert d[1] == ("utf-8", True, ";")
    assert d[2] == ("latin-1", False, "\t")
    assert d[3][2] == "," and d[5] == ("utf-8", False, ",")


def test_manifest(parsed):
    assert parsed[1]["column_names"] == ["Country", "GDP", "Year"]
    assert (parsed[1]["row_count"], parsed[1]["status"]) == (2, "ok")
    assert (parsed[3]["row_count"], parsed[3]["malformed_rows"], parsed[3]["status"]) == (2, 1, "ok")
    assert (parsed[4]["row_count"], parsed[4]["status"], parsed[4]["column_names"]) == (0, "error", ["Country", "GDP"])
    assert (parsed[5]["status"], parsed[5]["column_names"], parsed[5]["malformed_rows"]) == ("error", [], 0)


def test_cells_pad_short_lines_and_null_tokens(files):
    cells = upload_cells(parse_uploads(files)).filter(F.col("file_id") == 3).orderBy("row_index", "column_pos")
    got = [(r["row_index"], r["column_name"], r["value"]) for r in cells.collect()]
    assert got == [
        (0, "Country", "USA"), (0, "GDP", "1"), (0, "LE", None),
        (1, "Country", "India"), (1, "GDP", "1,324"), (1, "LE", None),
    ]


def test_quotes_and_latin1(files):
    cells = {(r["file_id"], r["row_index"], r["column_pos"]): r["value"] for r in upload_cells(parse_uploads(files)).collect()}
    assert cells[(7, 0, 0)] == 'a "quoted" name'
    assert cells[(7, 0, 1)] == "5"
    assert cells[(2, 1, 0)] == "Índia"
    assert cells[(1, 0, 1)] == "1,5"


def test_roles_exact_then_contained(parsed, files):
    ok = parse_uploads(files).filter(F.col("status") == "ok")
    roles = {(r["file_id"], r["role"]): r["column_name"] for r in map_roles(ok).collect()}
    assert roles[(1, "country_name")] == "Country" and roles[(1, "gdp")] == "GDP" and roles[(1, "year")] == "Year"
    assert roles[(2, "country_name")] == "Nation" and roles[(2, "population")] == "pop"
    assert roles[(7, "life_expectancy")] == "Sales"
    assert roles[(6, "country_name")] is None


def test_key_inference(files):
    p = parse_uploads(files)
    targets = p.filter(F.col("file_id") == 6).select("file_id", "row_count")
    r = infer_key_column(upload_cells(p), targets).first()
    assert (r["key_column"], r["column_pos"], r["distinct_values"]) == ("code", 0, 3)


def test_quoted_line_breaks_and_long_cells_stay_in_their_cell(spark):
    """Compared with a CSV reader that gets the whole text; the content is made up for this test."""
    import csv
    import io

    from concordia.sources.uploads import parse_uploads

    csv.field_size_limit(2_000_000)
    text = 'Country,Note,GDP\r\nUSA,"a\nb",1\n\nDEU,"say ""hi""\r\n\r\n, twice",2\nFRA,5" pipe,3\n "IND" ,"' + "x" * 1_000_000 + '",4\nBRA,"",5\n'
    files = spark.createDataFrame([(1, 1, "f", None, bytearray(text.encode()))], "file_id bigint, workspace_id bigint, file_name string, uploaded_at timestamp, content binary")
    row = parse_uploads(files).select("column_names", "rows").first()
    expected = [r for r in csv.reader(io.StringIO(text, newline=""), skipinitialspace=True) if r]
    assert [row.column_names, *row.rows] == expected


def test_file_whose_lines_are_all_too_long_is_an_error(spark):
    from concordia.sources.uploads import parse_uploads

    files = spark.createDataFrame([(1, bytearray(b"Country,GDP\nUSA,1,2\nDEU,3,4\n"))], "file_id bigint, content binary")
    row = parse_uploads(files).first()
    assert (row.status, row.row_count, row.malformed_rows, row.reason) == ("error", 0, 2, "no data line fits the header")


def test_quotes_inside_cells_keep_every_line(spark):
    """Compared with a CSV reader that gets the whole text; the contents are made up for this test."""
    import csv
    import io

    texts = ['id,name\n1,the 5 " pipe\n2,the 6 " pipe\n3,x\n', 'a;b\n x "y;1\n"u;v" w;2\n', 'a\tb\r\n"",\t""""\r\n" open\n', "a,b\r1,2\r3,4"]
    files = spark.createDataFrame([(k, bytearray(t.encode())) for k, t in enumerate(texts)], "file_id bigint, content binary")
    found = {r.file_id: [r.column_names, *r.rows] for r in parse_uploads(files).collect()}
    for k, text in enumerate(texts):
        assert found[k] == list(csv.reader(io.StringIO(text, newline=""), delimiter=",;\t,"[k], skipinitialspace=True))


def test_manifest_counts_no_lines_of_unusable_files(spark, scratch):
    from concordia.plans.upload_jobs import map_roles as roles_of_uploads
    from concordia.plans.upload_jobs import source_manifest, source_preview

    lines = "".join(f"{k},{k % 3 or 'n/a'}\n" for k in range(30))
    rows = [(1, "long.csv", None, bytearray(b"Country\nA,1\nB,2\n")), (2, "fine.csv", None, bytearray(f"Nation,GDP\nA,1,2\n{lines}".encode()))]
    spark.createDataFrame(rows, "file_id bigint, file_name string, uploaded_at timestamp, content binary").write.parquet(f"{scratch}/source_files.parquet")
    found = {r.file_id: (r.row_count, r.malformed_rows) for r in source_manifest(spark, scratch).collect()}
    assert found == {1: (0, 0), 2: (30, 1)}
    preview = [tuple(r) for r in source_preview(spark, scratch).orderBy("row_index", "column_pos").collect()]
    assert preview == [row for k in range(20) for row in ((2, k, 0, "Nation", str(k)), (2, k, 1, "GDP", str(k % 3 or "")))]
    assert {r.file_id for r in roles_of_uploads(spark, scratch).collect()} == {2}
