"""Ranked lexical search against a plain version, on rows made up for these tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from concordia.llm import term_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(documents, items, k):
    """Score every document for every item, one term at a time."""
    counted = {d: Counter(TERMS.findall((text or "").translate(LOWER))) for d, text in documents}
    sizes = {d: sum(c.values()) for d, c in counted.items()}
    n, volume = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    held = Counter(t for c in counted.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for d, counts in counted.items():
            score = 0
            for t in TERMS.findall((text or "").translate(LOWER)):
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                    score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * (75 + 25 * sizes[d] * n // volume)))
            if score:
                scores.append((-score, d))
        rows += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("blocks", [1, 3])
def test_ranking_equals_a_plain_version(spark, monkeypatch, blocks):
    monkeypatch.setattr(term_search, "SKETCH", 64)
    monkeypatch.setattr(term_search, "QUERIES", 100 if blocks == 1 else 10)
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(300)] + ["Élan", "ÉLAN", "éLAN", "naïve", "日本", "A1"]
    pick = 1 / np.arange(1, len(words) + 1)
    texts = [(" ", ", ", "\n", "_")[k % 4].join(rng.choice(words, 1 + k % 60, p=pick / pick.sum())) for k in range(800)]
    documents = list(enumerate([*texts, None, "", "...", texts[3], texts[3].upper(), "w1 " * 5000, "x" * 30000]))
    items = [(k, " ".join(rng.choice(words, 12))) for k in range(25)] + [(50, None), (51, "!"), (52, "unheard"), (53, "w1 w1 W1"), (54, texts[3])]
    docs = spark.createDataFrame([(d, t, "clash") for d, t in documents], "doc_id bigint, text string, score string")
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id bigint, text string")
    found = sorted(tuple(r) for r in term_search.rank_documents(docs.repartition(5), asked, 7).collect())
    assert found == plain_ranking(documents, items, 7)


def test_terms_of_long_texts_are_whole(monkeypatch):
    text = " ".join("ab" * (k % 50) for k in range(2000)) + "é" * 9000
    data, offsets = np.frombuffer((text + text).encode(), np.uint8), np.array([0, 1, 1]) * len(text.encode())
    offsets = np.append(offsets, 2 * offsets[1])
    whole = [np.concatenate(x) for x in zip(*term_search.term_hashes(data, offsets), strict=True)]
    monkeypatch.setattr(term_search, "STEP", 100)
    parts = [np.concatenate(x) for x in zip(*term_search.term_hashes(data, offsets), strict=True)]
    assert np.array_equal(whole, parts) and len(set(whole[0].tolist())) == 50 and np.bincount(whole[1]).tolist() == [1960, 0, 1960]


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b")], "item_id bigint, text string")
    assert term_search.rank_documents(docs.limit(0), items).count() == 0
    assert term_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in term_search.rank_documents(docs, items).collect()] == [1]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_benchmark_matches(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    rows = {t: [tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(key, "text").collect()] for t, key in (("documents", "doc_id"), ("benchmark", "item_id"))}
    assert sorted(tuple(r) for r in term_search.benchmark_matches(spark, folder).collect()) == plain_ranking(rows["documents"], rows["benchmark"], 20)
