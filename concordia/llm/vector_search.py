"""Nearest vectors by inner product, with a vantage-point tree per shard.

Appending sqrt(M^2 - |x|^2) to each vector, M being the largest norm, turns the
largest inner product into the smallest distance, which the triangle
inequality can prune. Shards of vectors and blocks of queries meet in a grid,
so a task holds one of each, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import written

SHARD = 8192
BLOCK = 4096
LEAF = 512


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(n, -1)


def vantage_tree(points: np.ndarray, rows: np.ndarray):
    """Split ``rows`` at the median distance to a vantage point, the first row: (point, median, inside, outside), or the rows of a leaf."""
    if len(rows) <= LEAF:
        return rows
    gaps = np.sqrt(((points[rows] - points[rows[0]]) ** 2).sum(axis=1))
    middle = float(np.median(gaps))
    inside = gaps <= middle
    if inside.all():
        inside = gaps < middle
        if not inside.any() or len(rows) - inside.sum() == len(rows):
            return rows
    return rows[0], middle, vantage_tree(points, rows[inside]), vantage_tree(points, rows[~inside])


def search_tree(tree, points: np.ndarray, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, factor: float, top: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (query, vector, score) that hold each query's ``k`` best of this tree, and some more.

    ``own`` has each query's id, which it does not find. A side of a split is
    skipped if the query is farther from the border than ``factor`` times its
    k-th best distance so far: at 1 nothing is missed, below 1 the search is
    faster and approximate.
    """
    norms = (queries**2).sum(axis=1)
    worst = np.full(len(queries), -np.inf)
    hits = []

    def visit(node, at: np.ndarray) -> None:
        if not len(at):
            return
        if isinstance(node, np.ndarray):
            # Each product is summed alone, so equal vectors get equal scores wherever they are.
            scores = np.einsum("qd,xd->qx", queries[at], vectors[node])
            scores[own[at][:, None] == ids[node][None, :]] = -np.inf
            if len(node) > k:
                worst[at] = np.maximum(worst[at], np.partition(scores, len(node) - k, axis=1)[:, len(node) - k])
            q, x = np.nonzero((scores >= worst[at][:, None]) & (scores > -np.inf))
            hits.append((at[q], node[x], scores[q, x]))
            return
        point, middle, inside, outside = node
        gap = np.sqrt(np.maximum(norms[at] + top - 2 * (queries[at] @ vectors[point]), 0)) - middle
        for first, second, side in ((inside, outside, gap <= 0), (outside, inside, gap > 0)):
            visit(first, at[side])
            reach = np.sqrt(np.maximum(norms[at[side]] + top - 2 * np.where(np.isfinite(worst[at[side]]), worst[at[side]], -1e300), 0))
            visit(second, at[side][np.abs(gap[side]) <= factor * reach + 1e-9])

    visit(tree, np.arange(len(queries)))
    return tuple(np.concatenate(x) for x in zip(*hits, strict=True)) if hits else (np.zeros(0, np.int64),) * 3


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors with the largest inner product to each query.

    Both tables have vec_id and embedding; a query does not find its own id.
    Ties go to the smaller vec_id. Vectors that are null, all zero, or hold a
    null or a non-finite number, and rows without an id, take no part; vectors
    only meet others of the same length. A repeated row is found as often as it
    occurs.
    """

    def sound(rows: DataFrame) -> DataFrame:
        fine = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"
        return rows.select("vec_id", "embedding").where(fine).withColumn("dim", F.size("embedding"))

    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    stored, asked = written(sound(vectors)), written(sound(queries))
    row = stored.agg(F.count("*").alias("n"), F.max(norm).alias("top")).first()
    shards, blocks, top = row["n"] // SHARD + 1, asked.count() // BLOCK + 1, row["top"] or 0.0

    def place(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    one = stored.select("dim", place(shards).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "embedding")
    two = asked.select("dim", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), place(blocks).alias("block"), "vec_id", "embedding")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        if len(left) and len(right):
            ids, own = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            x, q = _matrix(left["embedding"], len(ids)), _matrix(right["embedding"], len(own))
            points = np.column_stack([x, np.sqrt(np.maximum(top - (x**2).sum(axis=1), 0))])
            row, at, score = search_tree(vantage_tree(points, np.arange(len(ids))), points, x, q, own, ids, k, factor, top)
            order = np.lexsort((ids[at], -score, row))
            row, at, score = row[order], at[order], score[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < k
            found = [own[row[keep]], ids[at[keep]], score[keep]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    cell = ["dim", "shard", "block"]
    found = one.groupBy(cell).cogroup(two.groupBy(cell)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
