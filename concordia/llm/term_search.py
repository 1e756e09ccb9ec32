"""Ranked lexical search: every document for every query text, with exact scores.

A document's impacts, one for each of its terms, fold into a short sketch: terms
are hashed to coordinates, and a coordinate keeps the largest impact it gets.
One matrix product of sketches and query weights then bounds the score of many
documents for many queries. Documents are scored exactly in descending order
of their bounds, until no bound reaches the worst score still among the best.

Only the best rows of a task leave it, so documents are never shuffled. Queries
are taken in blocks of a fixed size; each block reads the texts twice, for the
counts that the weights need and for the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .ranking import Best, best_of_tasks
from .storage import written
from .words import pieces, rolling_sums, span_hashes, text_bytes, word_spans

SKETCH = 1024
QUERIES = 512
PIECE = 4 << 20
STEP = 1 << 20
DOCUMENTS = 2048

#: Letters, digits and all bytes beyond ASCII belong to terms, A-Z in lower case; everything else separates them.
TERM = np.full(256, 0x20, np.uint8)
for _low, _high, _shift in ((0x30, 0x39, 0), (0x61, 0x7A, 0), (0x80, 0xFF, 0), (0x41, 0x5A, 0x20)):
    TERM[_low : _high + 1] = np.arange(_low, _high + 1) + _shift


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A hash of every term and the number of its document, for about ``STEP`` bytes at a time.

    A run ends between two terms, so a long text is never held in wide arrays whole.
    """
    first = 0
    while first < len(data):
        last = min(first + STEP, len(data))
        while last < len(data) and TERM[data[last]] != 0x20:
            gaps = np.flatnonzero(TERM[data[last : last + 4096]] == 0x20)
            last = min(last + (int(gaps[0]) if len(gaps) else 4096), len(data))
        text = TERM[data[first:last]]
        starts, ends, counts = word_spans(text, np.clip(offsets - first, 0, len(text)))
        yield span_hashes(rolling_sums(text), starts, ends), np.repeat(np.arange(len(counts)), counts)
        first = last


def known_terms(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms per document, and how often it holds each of the sorted hashes ``terms``.

    The latter as keys ``document * len(terms) + term`` in ascending order with their counts.
    """
    sizes, keys = np.zeros(len(offsets) - 1, np.int64), []
    for hashes, documents in term_hashes(data, offsets):
        sizes += np.bincount(documents, minlength=len(sizes))
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        held = terms[at] == hashes
        keys.append(documents[held] * len(terms) + at[held])
    return sizes, *np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and offsets of a bounded number of documents at a time."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for first, last in pieces(offsets, PIECE):
            for a in range(first, last, DOCUMENTS):
                b = min(a + DOCUMENTS, last)
                yield ids[a:b], data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


class Queries:
    """A block of queries: their distinct terms, and per query the terms' places and repeats."""

    def __init__(self, texts: dict[int, list[str]]):
        found = {item: np.concatenate([np.zeros(0, np.uint64), *(h for t in rows for h, _ in self._hashes(t))]) for item, rows in texts.items()}
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *found.values()]))
        self.items = np.array([item for item, hashes in found.items() if len(hashes)], np.int64)
        self.of_item = [np.unique(np.searchsorted(self.terms, hashes), return_counts=True) for hashes in found.values() if len(hashes)]

    @staticmethod
    def _hashes(text: str):
        data = np.frombuffer(text.encode(), np.uint8)
        return term_hashes(data, np.array([0, len(data)]))

    def weigh(self, documents: int, terms: int, held: np.ndarray) -> None:
        """Set the weights from the corpus: its documents and terms, and the documents that hold each query term."""
        self.documents, self.volume = documents, terms
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
        self.weights = [weights[at] * repeats for at, repeats in self.of_item]
        self.coordinates = (self.terms % np.uint64(SKETCH)).astype(np.int64)
        self.sketch = np.zeros((SKETCH, len(self.items)), np.float32)
        for column, ((at, _), weight) in enumerate(zip(self.of_item, self.weights, strict=True)):
            np.add.at(self.sketch[:, column], self.coordinates[at], weight)


def impacts(counts: np.ndarray, sizes: np.ndarray, queries: Queries) -> np.ndarray:
    """What each of a document's terms adds per unit of weight, from its count and the document's size."""
    damping = 75 + 25 * sizes * queries.documents // max(queries.volume, 1)
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 12 * damping, 1)


def _count(queries: Queries):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = np.zeros(len(queries.terms), np.int64), np.zeros(2, np.int64)
        for _, data, offsets in _texts(batches):
            sizes, keys, _ = known_terms(data, offsets, queries.terms)
            held += np.bincount(keys % len(held), minlength=len(held))
            totals += [np.count_nonzero(sizes), sizes.sum()]
        values = np.concatenate([totals, held])
        yield pa.RecordBatch.from_pydict({"place": np.flatnonzero(values), "n": values[values > 0]})

    return count


def _search(queries: Queries, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, width = Best(len(queries.items), k, 1), len(queries.terms)
        for ids, data, offsets in _texts(batches):
            sizes, keys, counts = known_terms(data, offsets, queries.terms)
            if not len(keys):
                continue
            document, term = np.divmod(keys, width)
            impact = impacts(counts, sizes[document], queries)
            sketches = np.zeros((len(ids), len(queries.sketch)), np.float32)
            np.maximum.at(sketches, (document, queries.coordinates[term]), impact.astype(np.float32))
            # The sums are of positive numbers in single precision; the margin is far above their rounding.
            bounds = (sketches @ queries.sketch).T * np.float32(1.001)
            for query in np.flatnonzero(bounds.max(axis=1) >= best.worst):
                hopeful = np.flatnonzero(bounds[query] >= best.worst[query])
                hopeful = hopeful[np.argsort(-bounds[query, hopeful])]
                at, weights, first, step = queries.of_item[query][0], queries.weights[query], 0, k
                while first < len(hopeful) and bounds[query, hopeful[first]] >= best.worst[query]:
                    some = hopeful[first : first + step]
                    wanted = some[:, None] * width + at
                    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    best.add(query, ids[some], (np.where(keys[place] == wanted, impact[place], 0) * weights).sum(axis=1))
                    first, step = first + step, 2 * step
        yield pa.RecordBatch.from_pydict(dict(zip(("item_id", "doc_id", "score"), best.columns(queries.items), strict=True)))

    return search


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for the text of each item.

    ``documents`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored. A score is a sum over the item's terms, repeats included, of
    the term's rarity times its saturated frequency in the document, damped by
    the document's length. Scores of 0 are left out; equal ones go to the smaller
    doc_id. A null text is empty. Rows without an id take no part, nor do
    exact repeats of an item; several texts under one item_id are one query.
    A repeated document counts, and is found, as often as it occurs.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    asked = written(items.where("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct())
    blocks, parts = asked.count() // QUERIES + 1, []
    for block in range(blocks):
        grouped: dict[int, list[str]] = {}
        for row in asked.where(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {block}")).collect():
            grouped.setdefault(row["item_id"], []).append(row["text"] or "")
        queries = Queries(grouped)
        if len(queries.items):
            counts = np.zeros(len(queries.terms) + 2, np.int64)
            for row in texts.mapInArrow(_count(queries), "place bigint, n bigint").groupBy("place").sum("n").collect():
                counts[row[0]] = row[1]
            queries.weigh(int(counts[0]), int(counts[1]), counts[2:])
            found = texts.mapInArrow(_search(queries, k), "item_id bigint, doc_id bigint, score bigint")
            parts.append(written(best_of_tasks(found, "item_id", [F.desc("score"), F.asc("doc_id")], k)))
    result = documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for part in parts:
        result = result.unionByName(part)
    return result.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked benchmark texts."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
