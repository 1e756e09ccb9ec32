"""Exact top-k search by inner product with the threshold algorithm.

Every batch of vectors gets a sorted list per dimension. A query reads all lists
from the end that suits the sign of its component, scores each vector when it
first appears in one, and goes on with the next entries. What a list has not
shown yet is no better than its last entry, so the last entries of all lists
together bound every unseen vector; the search of the batch ends when that
bound cannot beat the k-th best result that the task has found so far.

Only each task's best results leave it. Queries come in blocks of a fixed size,
one pass over the vectors for each, and vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .ranking import Best, best_of_tasks
from .storage import written

QUERIES = 4096
SCALE = 1024
DEPTH = 16


def _by_length(table: pa.Table | pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors of the rows, apart for each length of vector."""
    sizes, column = table["dim"].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table["dim"].to_numpy(), table["embedding"]
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ids, values = np.asarray(table["vec_id"]), column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    return {int(d): (ids[sizes == d], np.floor(SCALE * values[starts[sizes == d][:, None] + np.arange(d)])) for d in np.unique(sizes)}


def search_lists(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, best: Best, first: int = 0) -> int:
    """Add the best of ``vectors`` for each query to ``best``, from its place ``first`` on; returns how many scores it took."""
    n, scored = len(ids), 0
    # Sums of whole numbers are exact up to 2^53 in double precision, and up to 2^63 in the wider type.
    if vectors.shape[1] * np.abs(vectors).max() * np.abs(queries).max() >= 2.0**53:
        vectors, queries = vectors.astype(np.longdouble), queries.astype(np.longdouble)
    rising = np.argsort(vectors, axis=0)
    falling, dims = rising[::-1], np.arange(vectors.shape[1])
    for place, query in enumerate(queries):
        seen, depth, at = np.zeros(n, bool), 0, first + place
        while depth < n:
            last = falling[depth], rising[depth]
            if (np.where(query > 0, vectors[last[0], dims], vectors[last[1], dims]) * query).sum() < best.worst[at]:
                break
            end, fresh = min(2 * depth or DEPTH, n), np.zeros(n, bool)
            fresh[falling[depth:end, query > 0]] = True
            fresh[rising[depth:end, query <= 0]] = True
            new = np.flatnonzero(fresh & ~seen)
            scored += len(new)
            seen[new] = True
            found = new[ids[new] != own[place]]
            best.add(at, ids[found], (vectors[found] @ query).astype(np.int64))
            depth = n if seen.all() else end
    return scored


def _search(asked: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {d: Best(len(own), k, -(2**63)) for d, (own, _) in asked.items()}
        for batch in batches:
            for d, (ids, vectors) in _by_length(batch).items():
                if d in asked:
                    search_lists(ids, vectors, asked[d][1], asked[d][0], best[d])
        for d, (own, _) in asked.items():
            yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), best[d].columns(own), strict=True)))

    return search


def exact_top(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors with the highest inner product with each query.

    Both tables have vec_id and embedding. Each component x counts as the whole
    number floor(1024 * x); scores have to fit into 64 bits. A query does not
    find its own id, and equal scores go to the smaller vec_id. Vectors only
    meet others of the same length. Rows without an id and vectors that are
    null, empty, or hold a null or non-finite component take no part. A repeated
    query is asked once; a repeated vector is found as often as it occurs.
    """
    fine = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('inf'))"

    def sound(rows: DataFrame) -> DataFrame:
        return rows.where(fine).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.size("embedding").alias("dim"))

    stored, asked = sound(vectors), written(sound(queries).distinct())
    blocks, schema = asked.count() // QUERIES + 1, "query_id bigint, vec_id bigint, score bigint"
    result = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    for block in range(blocks):
        some = _by_length(asked.where(F.expr(f"pmod(xxhash64(vec_id), {blocks}) = {block}")).toArrow())
        found = stored.mapInArrow(_search(some, k), schema)
        result = result.unionByName(written(best_of_tasks(found, "query_id", [F.desc("score"), F.asc("vec_id")], k)))
    return result.select("query_id", "rank", "vec_id", "score")


def embedding_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best vectors, in whole numbers, for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top(vectors, vectors.where("vec_id % 100 = 0"))
