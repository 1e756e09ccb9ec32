"""Jobs without reference SQL, checked against a brute-force version or an exact round trip."""

import csv
import io
import json
import math
import os

import pytest

from concordia.config import NULL_TOKENS
from concordia.plans import indicator_jobs, upload_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _brute_force_intake(content: bytes):
    """Plain-Python reading of one uploaded file with the standard csv module."""
    has_bom = content.startswith(b"\xef\xbb\xbf")
    try:
        content.decode("utf-8")
        encoding = "utf-8"
    except UnicodeDecodeError:
        encoding = "latin-1"
    head = content[:8192]
    counts = {d: head.count(d.encode()) for d in (",", ";", "\t")}
    delimiter = max((",", ";", "\t"), key=lambda d: (counts[d], -(",", ";", "\t").index(d)))
    body = content[3:] if has_bom else content
    text = body.decode("utf-8" if encoding == "utf-8" else "latin-1")
    parsed = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, skipinitialspace=True) if r]
    header, data = (parsed[0], parsed[1:]) if parsed else ([], [])
    kept = [r for r in data if len(r) <= len(header)]
    return encoding, delimiter, header, kept, len(data) - len(kept), "ok" if kept else "error"


@pytest.fixture(scope="module")
def brute(spark, folder):
    files = spark.read.parquet(os.path.join(folder, "source_files.parquet")).select("file_id", "content").collect()
    return {r["file_id"]: _brute_force_intake(bytes(r["content"])) for r in files}


def test_manifest_matches_csv_module(spark, folder, brute):
    got = {r["file_id"]: r for r in upload_jobs.source_manifest(spark, folder).collect()}
    for fid, (enc, delim, header, kept, malformed, status) in brute.items():
        r = got[fid]
        assert (r["encoding"], r["delimiter"], r["column_names"]) == (enc, delim, header), fid
        assert (r["row_count"], r["malformed_rows"]) == ((len(kept), malformed) if status == "ok" else (0, 0)), fid


def test_cells_match_csv_module(spark, folder, brute):
    expected = set()
    for fid, (_, _, header, kept, _, status) in brute.items():
        if status != "ok":
            continue
        for i, row in enumerate(kept):
            for pos, name in enumerate(header):
                value = row[pos] if pos < len(row) else None
                expected.add((fid, i, pos, name, None if value in NULL_TOKENS else value))
    got = {tuple(r) for r in upload_jobs.read_sources(spark, folder).collect()}
    assert got == expected


def test_lineage_counts_equal_the_log(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    counts = {r[0]: r[1] for r in indicator_jobs.lineage_type_counts(spark, small).collect() if r[1]}
    log = indicator_jobs.lineage_log(spark, small)
    by_type = {r[0]: r[1] for r in log.groupBy("transformation_type").count().collect()}
    assert counts == by_type


def test_key_inference_matches_brute_force(spark, data_dir):
    import re

    from concordia.config import KEY_NUMBER_PATTERN, ROLE_CANDIDATES
    from concordia.plans import upload_jobs

    big = os.path.join(data_dir, "sf0.1")
    files = spark.read.parquet(os.path.join(big, "source_files.parquet")).select("file_id", "content").collect()
    number = re.compile(KEY_NUMBER_PATTERN)
    expected = {}
    for r in files:
        _, _, header, kept, _, status = _brute_force_intake(bytes(r["content"]))
        if status != "ok":
            continue
        names = [h.strip().lower() for h in header]
        loose = [h.lower().replace("_", " ") for h in header]
        cands = ROLE_CANDIDATES["country_name"]
        if any(c.lower() in names for c in cands) or any(c.lower().replace("_", " ") in h for c in cands for h in loose):
            continue
        best = None
        for pos, name in enumerate(header):
            values = [row[pos] if pos < len(row) else None for row in kept]
            values = [None if v in NULL_TOKENS else v for v in values]
            present = [v for v in values if v is not None]
            distinct = len(set(present))
            texty = any(not number.match(v) for v in present)
            if (texty or distinct >= 0.8 * len(kept)) and (best is None or distinct > best[2]):
                best = (name, pos, distinct)
        expected[r["file_id"]] = best or (None, None, None)
    got = {r["file_id"]: (r["key_column"], r["column_pos"], r["distinct_values"]) for r in upload_jobs.infer_key_column(spark, big).collect()}
    assert got == expected


def test_role_mapping_matches_brute_force(spark, data_dir):
    from concordia.config import ROLE_CANDIDATES, ROLE_ORDER
    from concordia.plans import upload_jobs

    big = os.path.join(data_dir, "sf0.1")
    files = spark.read.parquet(os.path.join(big, "source_files.parquet")).select("file_id", "content").collect()
    expected = set()
    for r in files:
        _, _, header, _, _, status = _brute_force_intake(bytes(r["content"]))
        if status != "ok":
            continue
        for role in ROLE_ORDER:
            found = None
            for cand in ROLE_CANDIDATES[role]:
                hits = [i for i, h in enumerate(header) if h.strip().lower() == cand.strip().lower()]
                if hits:
                    found = hits[0]
                    break
            if found is None:
                for cand in ROLE_CANDIDATES[role]:
                    want = cand.lower().replace("_", " ")
                    hits = [i for i, h in enumerate(header) if want in h.lower().replace("_", " ")]
                    if hits:
                        found = hits[0]
                        break
            expected.add((r["file_id"], role, None if found is None else header[found], found))
    got = {tuple(r) for r in upload_jobs.map_roles(spark, big).collect()}
    assert got == expected


def test_ranking_top_keeps_the_first_ranks(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    full = indicator_jobs.rank_by_metric(spark, small).orderBy("rank").collect()
    top = indicator_jobs.rank_by_metric(spark, small, top=5).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full[:5]]
