"""Delivery folders against a plain version that reads one file after the other with Python alone."""

import csv
import datetime
import io
import re

import pytest

from concordia.config import KEY_NUMBER_PATTERN, NULL_TOKENS, PLAIN_NUMBER_PATTERN, ROLE_CANDIDATES, ROLE_ORDER
from concordia.plans.folder_jobs import FolderRun, csv_folder_quality, harmonize_csv_folder, trace_harmonized_values
from concordia.streaming.folder_stream import DELIVERY_SCHEMA, FolderTable, follow_folder

# Two roles claim one column, a file has no country header, one is broken; all contents are made up for this test.
FILES = [
    (4, "late.csv", 5, "Nation;Life Expectancy;pop\nindia;60 years;-5\nIndia;61;7\n"),
    (1, "sales.csv", 2, "Country;Sales;gdp\nGERMANY;-5;-2\nIndia;71;1.5e0\nNowhere;80;3\n"),
    (2, "first.csv", 1, 'code,Year,GDP\nDE,2001.5,"$1.5T"\nIN,2002,-5\nUS,2003,n/a\n" Brazil ",,.5\n'),
    (3, "empty.csv", 0, ""),
    (5, "tie.csv", 2, "Country Life Expectancy,Year\nGermany,in 1999\n12,2001\n"),
]


def plain_year(text):
    text = text.strip()
    for shape, form in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"), (r"\d\d/\d\d/\d{4}", "%d/%m/%Y"), (r"\d{8}", "%Y%m%d")):
        if re.fullmatch(shape, text):
            try:
                return datetime.datetime.strptime(text, form).year
            except ValueError:
                pass
    if found := re.fullmatch(r"(?i)(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) (\d{4})", text) or re.search(r"(?<!\d)((?:19|20)\d\d)(?!\d)", text):
        return int(found[1])
    whole = text.replace(",", "")
    number = float(whole) if re.match(PLAIN_NUMBER_PATTERN, whole) else 0.5
    return int(number) if number.is_integer() and 1900 <= number <= 2100 else None


def plain_label(text):
    return " ".join("".join(c for c in text.lower() if c.isalnum() or c.isspace()).split())


def plain_read(content):
    """Header and data lines of a file, missing cells as None."""
    body = content.removeprefix(b"\xef\xbb\xbf")
    try:
        text = body.decode()
    except UnicodeDecodeError:
        text = body.decode("latin-1")
    delimiter = max(",;\t", key=lambda d: content[:8192].count(d.encode()))
    header, *rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, skipinitialspace=True) if r] or [[]]
    rows = [r + [None] * (len(header) - len(r)) for r in rows if len(r) <= len(header)]
    return header, [[None if x in NULL_TOKENS else x for x in r] for r in rows]


def plain_role(header, role):
    for read, match in ((lambda x: x.strip().lower(), lambda h, c: h == c), (lambda x: x.lower().replace("_", " "), lambda h, c: c in h)):
        for candidate in ROLE_CANDIDATES[role]:
            for at, name in enumerate(header):
                if match(read(name), read(candidate)):
                    return at
    return None


def plain_columns(header, rows):
    at = {role: plain_role(header, role) for role in ROLE_ORDER}
    if at["country_name"] is None:
        best = (0, None)
        for place in range(len(header)):
            cells = [r[place] for r in rows if r[place] is not None]
            if any(not re.match(KEY_NUMBER_PATTERN, x) for x in cells) or len(set(cells)) >= 0.8 * len(rows):
                best = max(best, (len(set(cells)), -place), key=lambda b: (b[0], b[1] if b[1] is not None else -99))
        at["country_name"] = None if best[1] is None else -best[1]
    return {role: None if place in [at[x] for x in ROLE_ORDER[k + 1 :]] else place for k, (role, place) in enumerate(at.items())}


def plain_harmonize(files, aliases):
    """The canonical rows, and per country and field every (value, file, line, header, text), one per file."""
    known, codes = {}, {}
    for entity in sorted(aliases, key=lambda a: a["position"]):
        code2, code3 = ((entity[c] or "").upper() or None for c in ("iso_alpha2", "iso_alpha3"))
        codes[entity["canonical"]] = code2, code3
        for label in (entity["canonical"], *(entity["aliases"] or []), code2, code3):
            if label:
                known.setdefault(plain_label(label), entity["canonical"])
    values = {}
    for file in sorted(files, key=lambda f: (f["uploaded_at"], f["file_id"])):
        header, rows = plain_read(bytes(file["content"]))
        at = plain_columns(header, rows)
        plain = {role: place is not None and all(r[place] is None or re.match(PLAIN_NUMBER_PATTERN, r[place]) for r in rows) for role, place in at.items()}
        for line, row in enumerate(rows):
            cells = {role: None if place is None else row[place] for role, place in at.items()}
            label = cells.pop("country_name")
            name = "" if label is None else known.get(plain_label(label), plain_label(label).upper())
            country = values.setdefault(name, {role: [] for role in cells})
            for role, text in cells.items():
                if text is None:
                    continue
                if plain[role]:
                    value = float(text)
                    value = value if role != "year" or value.is_integer() else None
                elif role == "year":
                    value = plain_year(text)
                else:
                    found = re.search(r"[-+]?[0-9]*\.[0-9]+|[0-9]+", text)
                    value = float(found[0]) if found else None
                if role != "year" and value is not None and not 0 <= value <= (120 if role == "life_expectancy" else float("inf")):
                    value = None
                if value is not None and file["file_id"] not in [v[1] for v in country[role]]:
                    country[role].append((value, file["file_id"], line, header[at[role]], text))
    table = [(name, *codes.get(name, (None, None)), *(c[r][0][0] if c[r] else None for r in ("gdp", "population", "year", "life_expectancy"))) for name, c in values.items()]
    return sorted(table), values


@pytest.fixture(scope="module")
def made_up(spark, golden_aliases):
    day = datetime.datetime(2025, 1, 1)
    rows = [(i, name, day + datetime.timedelta(days=age), bytearray(text.encode())) for i, name, age, text in FILES]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA), golden_aliases


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_made_up_files_find_their_columns(made_up):
    run = FolderRun(*made_up)
    table = {r[0]: r[1:] for r in rows_of(run.canonical)}
    assert rows_of(run.canonical) == plain_harmonize(*(t.collect() for t in made_up))[0]
    # 'Sales' supplies life expectancy; numeric columns are taken whole, so -2 is out of range and 1.5e0 is 1.5.
    assert table["INDIA"] == ("IN", "IND", 5.0, 7.0, 2002, 71.0) and table["NOWHERE"][2:] == (3.0, None, None, 80.0)
    # The country column of one file serves life expectancy alone, so its lines have no label.
    assert table[""] == (None, None, None, None, 1999, 12.0)
    reports = run.reports()
    assert [tuple(r)[::3] for r in reports["left_out"].collect()] == [(3, "empty content")]
    violations = {(r.file_id, r.source_column, r.row_index, r.original_value) for r in reports["lineage"].where("transformation_type = 'RANGE_VIOLATION'").collect()}
    assert violations == {(1, "Sales", 0, "-5"), (1, "gdp", 0, "-2"), (4, "pop", 0, "-5")}
    assert {tuple(r) for r in reports["conflicts"].where("country_name = 'INDIA'").collect()} == {
        ("INDIA", "gdp", 2, 5.0, 1, 1, 1.5), ("INDIA", "life_expectancy", 1, 71.0, 4, 0, 60.0)}
    assert reports["status"].first().status == reports["validation"].first().status == "FAIL"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_folder_equals_the_plain_version(spark, data_dir, scratch, name):
    folder = f"{data_dir}/{name}"
    files, aliases = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("delivery_files", "country_aliases"))
    table, values = plain_harmonize(files, aliases)
    assert rows_of(harmonize_csv_folder(spark, folder, f"{scratch}/run")) == table
    assert spark.read.json(f"{scratch}/run/status").count() == 1 and spark.read.json(f"{scratch}/run/quality").count() > 0
    origins = [(c, f, *v[0], *(v[1][:2] if len(v) > 1 else (None, None))) for c, fields in values.items() for f, v in fields.items() if v]
    assert rows_of(trace_harmonized_values(spark, folder)) == sorted(origins, key=lambda r: r[:2])


def test_quality_of_files(spark, scratch, made_up):
    files, aliases = made_up
    files.write.parquet(f"{scratch}/delivery_files.parquet")
    aliases.write.parquet(f"{scratch}/country_aliases.parquet")
    found = {r.file_id: tuple(r)[1:] for r in csv_folder_quality(spark, scratch).collect()}
    assert set(found) == {1, 2, 4, 5}
    # Made up by hand: 3 lines of 3 cells, one label of three unknown, one text a line.
    assert found[1] == (3, 3, 0, 78.33, 0.0, 0.0, 6.67, 15.0, 0.0, ["unresolved_labels", "non_numeric_strings"])
    assert found[2] == (4, 3, 0, 65.83, 4.17, 0.0, 0.0, 15.0, 15.0, ["no_country_column", "non_numeric_strings", "missing_cells"])


def test_stream_equals_the_batch_in_any_order(spark, scratch, made_up):
    files, aliases = made_up
    expected, rows = rows_of(FolderRun(files, aliases).canonical), files.collect()
    table = FolderTable(aliases, f"{scratch}/out")
    assert table.table.count() == table.quarantine.count() == 0
    for step, batch in enumerate(([rows[0], rows[1]], [rows[2], rows[1], rows[3]], [rows[4], rows[0]])):
        spark.createDataFrame(batch, DELIVERY_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{step}")
        follow_folder(table, f"{scratch}/in/*", f"{scratch}/checkpoint").awaitTermination()
        # A new process finds the table as the last one left it, and a batch that runs again changes nothing.
        table = FolderTable(aliases, f"{scratch}/out")
        table.add(files.limit(1), step)
        assert rows_of(table.table) == rows_of(FolderRun(spark.createDataFrame(sum([spark.read.parquet(f"{scratch}/in/{k}").collect() for k in range(step + 1)], []), DELIVERY_SCHEMA).dropDuplicates(["file_id"]), aliases).canonical)
    assert rows_of(table.table) == expected
    assert [(r.file_id, r.reason) for r in table.quarantine.collect()] == [(3, "empty content")]
