"""Exact top-k search against all inner products, on rows made up for these tests."""

import numpy as np
import pytest

from concordia.llm import threshold_search
from concordia.llm.ranking import Best


def plain_top(rows, asked, k):
    """Every query against every vector, in Python's whole numbers."""
    whole = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows]
    out = []
    for q, own in whole:
        if q in asked:
            scores = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, v in whole if i != q and len(v) == len(own))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 4096])
def test_top_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(threshold_search, "QUERIES", block)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 6)).round(2)
    x[100:140] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, [0.0] * 6), (710, [1e5] * 6), (720, [1.0, -2.0]), (730, [0.5, 0.5])]
    odd = [(800, None), (810, []), (820, [float("nan")] * 6), (830, [None] * 6), (840, [float("-inf")] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id bigint, embedding array<double>, rank int")
    found = threshold_search.exact_top(vectors.repartition(3), vectors.where("vec_id % 10 = 0").unionAll(vectors.where("vec_id = 0")), 5)
    assert sorted(tuple(r) for r in found.collect()) == plain_top(rows, set(range(0, 1000, 10)), 5)
    assert threshold_search.exact_top(vectors.limit(0), vectors).count() == 0
    assert threshold_search.exact_top(vectors, vectors.limit(0)).count() == 0


def test_search_ends_at_the_threshold():
    rng = np.random.default_rng(1)
    vectors = np.floor(1024 * rng.normal(size=(5000, 3)))
    vectors[:50] *= 20
    best = Best(1, 10, -(2**63))
    scored = threshold_search.search_lists(np.arange(5000), vectors, vectors[:1], np.array([0]), best)
    scores = vectors[1:] @ vectors[0]
    assert scored < 500 and best.scores[0].tolist() == sorted(scores.astype(int).tolist())[::-1][:10]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_embedding_top(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None]
    found = sorted(tuple(r) for r in threshold_search.embedding_top(spark, folder).collect())
    assert found == plain_top(rows, {i for i, _ in rows if i % 100 == 0}, 10)
