"""Quality rules: hand-set limits, then gradient-boosted trees over document statistics.

The trees are trained on a bounded sample of labelled documents and flattened
into numpy node arrays, which score whole Arrow batches at once inside Spark
tasks. Features listed in ``FALLING`` can only lower a document's score as they
grow, so more repetition or more symbols never makes a document look better.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import LOWER, pieces, rolling_sums, shingles, span_hashes, text_bytes, word_spans

FEATURES = ("n_words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "digits", "punctuation", "distinct_words", "words_per_line")
#: Features that may never raise the score as they grow.
FALLING = ("symbols", "repeated_lines", "repeated_words")
#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 20_000

_COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_COUNT_NAMES = [x.split()[0] for x in _COUNTS.split(", ")]


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_SYMBOLS, _DIGITS, _CAPITALS = _table("#*$%&|<>"), _table("0123456789"), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = _table("!\"'(),-./:;?@[]_`{}~=+^\\")


def _repeated(hashes: np.ndarray, n_words: int, width: int) -> int:
    """Words inside runs of ``width`` words that occur at least twice in the document."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(hashes, twice))
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + width, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def statistics(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The five counts and the features of each text, one row per text; a null counts as empty."""
    data, offsets = text_bytes(column)
    counts, features = np.zeros((len(offsets) - 1, len(_COUNT_NAMES)), np.int64), np.zeros((len(offsets) - 1, len(FEATURES)))
    for first, last in pieces(offsets):
        raw, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, n_words = word_spans(raw, bounds)
        words = span_hashes(rolling_sums(raw), starts, ends)
        runs, sizes = shingles(words, n_words, width)
        places, at = np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([[0], np.cumsum(n_words)])

        def total(mask: np.ndarray, bounds: np.ndarray = bounds) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(mask)])
            return sums[bounds[1:]] - sums[bounds[:-1]]

        solid = np.zeros(len(raw) + 1, np.int8)
        solid[starts] = 1
        solid[ends] -= 1
        chars = total((np.cumsum(solid[:-1]) > 0) & ((raw & 0xC0) != 0x80))
        symbols = total(_SYMBOLS[raw])
        repeated = np.array([_repeated(runs[a:b], n, width) if n > width else 0 for (a, b), n in zip(pairwise(places), n_words, strict=True)], np.int64)
        lines, again, distinct = np.zeros(len(n_words)), np.zeros(len(n_words), np.int64), np.zeros(len(n_words))
        for k, (a, b) in enumerate(pairwise(bounds)):
            full = [x for x in raw[a:b].tobytes().split(b"\n") if x and not x.isspace()]
            lines[k], again[k] = len(full), len(full) - len(set(full))
            distinct[k] = len(np.unique(words[at[k] : at[k + 1]]))
        counts[first:last] = np.stack([n_words, chars, symbols, again, repeated], axis=1)
        some, letters = np.maximum(n_words, 1), np.maximum(chars, 1)
        features[first:last] = np.stack(
            [
                n_words, chars / some, symbols / some, again / np.maximum(lines, 1), repeated / some,
                total(_CAPITALS[raw]) / letters, total(_DIGITS[raw]) / letters, total(_PUNCTUATION[raw]) / letters,
                distinct / some, n_words / np.maximum(lines, 1),
            ],
            axis=1,
        )
    return counts, features


@dataclass(frozen=True)
class Trees:
    """Boosted trees as flat node arrays: node ``i`` sends a row to ``left[i]`` if ``row[feature[i]] <= limit[i]``, else to ``left[i] + 1``; leaves point at themselves."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that each row is a good document."""
        out, every = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                inner = self.left[node] != node
                node = np.where(inner, self.left[node] + (rows[every, self.feature[node]] > self.limit[node]), node)
            out += self.value[node]
        return out


def fit_trees(rows: np.ndarray, good: np.ndarray, signs: np.ndarray, n_trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 64, least: float = 5.0) -> Trees | None:
    """Fit boosted trees for the logistic loss; ``signs`` holds -1, 0 or 1 per feature.

    A split on a constrained feature is taken only if its two sides are in
    order, and the middle of their values bounds everything below either side,
    so the constraint holds for the whole tree. Returns None if ``good`` has
    fewer than two classes.
    """
    if len(good) == 0 or good.min() == good.max():
        return None
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T, strict=True)], axis=1)
    base = float(np.log(good.mean() / (1 - good.mean())))
    margin = np.full(len(good), base)
    feature, limit, left, value, roots = [], [], [], [], []

    def grow(node: int, at: np.ndarray, slope: np.ndarray, curve: np.ndarray, low: float, high: float, level: int) -> None:
        value[node] = rate * float(np.clip(slope[at].sum() / (curve[at].sum() + 1), low, high))
        margin[at] += value[node]
        if level == depth:
            return
        best = (1e-6, 0, 0, 0.0)
        whole = slope[at].sum() ** 2 / (curve[at].sum() + 1)
        for f, c in enumerate(cuts):
            if not len(c):
                continue
            s = np.cumsum(np.bincount(binned[at, f], slope[at], len(c) + 1))
            h = np.cumsum(np.bincount(binned[at, f], curve[at], len(c) + 1))
            a, b = s[:-1] / (h[:-1] + 1), (s[-1] - s[:-1]) / (h[-1] - h[:-1] + 1)
            gain = s[:-1] ** 2 / (h[:-1] + 1) + (s[-1] - s[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - whole
            fits = (h[:-1] >= least) & (h[-1] - h[:-1] >= least) & (signs[f] * (b - a) >= 0)
            gain = np.where(fits, gain, 0)
            if gain.max(initial=0) > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(np.clip((a[k] + b[k]) / 2, low, high)))
        gain, f, k, middle = best
        if gain <= 1e-6:
            return
        margin[at] -= value[node]
        feature[node], limit[node], left[node] = f, float(cuts[f][k]), len(feature)
        for side in range(2):
            for store, x in ((feature, 0), (limit, 0.0), (left, len(feature)), (value, 0.0)):
                store.append(x)
            left[-1] = len(feature) - 1
        down = binned[at, f] <= k
        lower = (low, middle) if signs[f] > 0 else (middle, high) if signs[f] < 0 else (low, high)
        upper = (middle, high) if signs[f] > 0 else (low, middle) if signs[f] < 0 else (low, high)
        first = left[node]
        grow(first, at[down], slope, curve, *lower, level + 1)
        grow(first + 1, at[~down], slope, curve, *upper, level + 1)

    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        root = len(feature)
        for store, x in ((feature, 0), (limit, 0.0), (left, root), (value, 0.0)):
            store.append(x)
        roots.append(root)
        grow(root, np.arange(len(good)), good - chance, chance * (1 - chance), -np.inf, np.inf, 0)
    return Trees(np.array(feature), np.array(limit), np.array(left), np.array(value), np.array(roots), depth, base)


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``rows`` labelled documents, the same ones each time.

    Rows of ``labels`` without an id or label are left out; a document with
    several labels counts as its lowest.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_good")

    def measure(batches):
        for batch in batches:
            _, features = statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2).cast(pa.float64()), pa.array(list(features), pa.list_(pa.float64()))], ["doc_id", "good", "features"])

    found = texts.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, good double, features array<double>").toArrow().sort_by([("doc_id", "ascending")])
    return np.array(found["features"].to_pylist(), float).reshape(-1, len(FEATURES)), (found["good"].to_numpy() > 0).astype(float)


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Trees that tell good documents from bad ones; None without labels of both kinds."""
    return fit_trees(*training_rows(docs, labels, rows), np.array([-1 if f in FALLING else 0 for f in FEATURES]))


def _verdicts(column: pa.Array, model: Trees | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    counts, features = statistics(column)
    failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
    score = model.score(features) if model is not None else np.zeros(len(features))
    return counts, failed, ~failed & (score >= 0), score


def judge_quality(docs: DataFrame, model: Trees | None) -> DataFrame:
    """One row per document: its counts, whether it breaks a fixed limit, whether it is kept, and its score.

    Fixed limits: fewer than ten words, or over a fifth of the words in
    repeated five-word runs. Others are kept if the trees' log-odds are not
    negative; without a model they are all kept. A null text has no words.
    Columns of ``docs`` other than ``doc_id`` and ``text`` are not looked at.
    """

    def judge(batches):
        for batch in batches:
            counts, failed, kept, score = _verdicts(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (*counts.T.copy(), failed, kept, score))], ["doc_id", *_COUNT_NAMES, "base_failed", "kept", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_COUNTS}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, model: Trees | None) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_verdicts(batch.column(at), model)[2]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document with trees fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))
