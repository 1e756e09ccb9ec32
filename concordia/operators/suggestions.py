"""Known labels nearest to unknown ones by edit distance.

Typing errors are found through deletion neighbourhoods: two labels at most
``NEAR`` edits apart become equal after at most that many deletions in each, so a
join on shortened forms meets every such pair and few others. Labels that are
farther from all known ones, or too long to shorten in all ways, are compared with
the known labels in blocks, many at a time, which keeps the result exact.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

NEAR = 2
LONGEST = 40
BLOCK = 20_000
STEP = 256
PAIRS = "label string, known string, distance int"


def without_accents(text: str) -> str:
    """The text after canonical decomposition, without its combining marks."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))


def _plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"label": batch["label"], "plain": pa.array([without_accents(x) for x in batch["label"].to_pylist()], pa.string())})


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, STEP):
            rows = [(label, form) for label in batch["plain"].slice(first, STEP).to_pylist() for form in shorter_forms(label)]
            yield pa.RecordBatch.from_pydict({name: pa.array(column, pa.string()) for name, column in zip(("plain", "form"), zip(*rows, strict=True), strict=True)})


def shorter_forms(label: str) -> set[str]:
    """The label with up to ``NEAR`` of its characters left out, in all ways."""
    places = range(len(label))
    return {"".join(c for k, c in enumerate(label) if k not in gone) for n in range(NEAR + 1) for gone in combinations(places, n)}


def edit_distances(label: str, known: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Edit distance from ``label`` to each known one, given as rows of code points with their lengths."""
    places = np.arange(known.shape[1] + 1)
    row = np.tile(places, (len(known), 1))
    for k, c in enumerate(label):
        kept = np.minimum(row[:, 1:] + 1, row[:, :-1] + (known != ord(c)))
        row[:, 0], row[:, 1:] = k + 1, kept
        # An insertion carries the value on its left over at a cost of one; all places at once.
        row = np.minimum.accumulate(row - places, axis=1) + places
    return row[np.arange(len(known)), lengths]


def _compare(known: list[str]):
    groups = []
    # Labels of similar length share a table, so one long label does not widen all rows.
    for size in {len(x).bit_length() for x in known}:
        texts = [x for x in known if len(x).bit_length() == size]
        points = np.zeros((len(texts), max(map(len, texts))), np.int32)
        for at, text in enumerate(texts):
            points[at, : len(text)] = [ord(c) for c in text]
        groups.append((texts, points, np.array([len(x) for x in texts])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for label in batch["plain"].to_pylist():
                pairs = [(int(d), text) for texts, *rest in groups for d, text in zip(edit_distances(label, *rest), texts, strict=True)]
                least = min(pairs)[0]
                found += [(label, text, d) for d, text in pairs if d == least]
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32()), strict=True)], ["label", "known", "distance"])

    return compare


def nearest_labels(labels: DataFrame, known: DataFrame) -> DataFrame:
    """``label, known, distance`` for the known labels nearest to each label, all of them on a tie.

    Both frames have a column label without NULLs; repeated ones count once.
    Accents are ignored, so the distance is 0 where only they differ.
    """
    asked, answers = (materialize(df.select("label").distinct().mapInArrow(_plain, "label string, plain string")) for df in (labels, known))
    forms = [df.where(F.length("plain") <= LONGEST).select("plain").distinct().mapInArrow(_shortened, "plain string, form string") for df in (asked, answers)]
    met = forms[0].join(forms[1].withColumnRenamed("plain", "known"), "form").select(F.col("plain").alias("label"), "known").distinct()
    near = materialize(met.withColumn("distance", F.levenshtein("label", "known")).where(F.col("distance") <= NEAR))
    far = materialize(asked.select("plain").distinct().join(near, F.col("plain") == F.col("label"), "left_anti"))
    pairs, texts = near, answers.select("plain").distinct()
    blocks = texts.count() // BLOCK + 1
    for block in range(blocks):
        some = [row[0] for row in texts.where(F.expr(f"pmod(xxhash64(plain), {blocks}) = {block}")).collect()]
        if some:
            pairs = pairs.unionByName(far.mapInArrow(_compare(some), PAIRS))
    closest = pairs.groupBy("label").agg(F.min("distance").alias("distance")).join(pairs, ["label", "distance"])
    named = closest.select(F.col("label").alias("_asked"), F.col("known").alias("_known"), "distance")
    back = named.join(answers.select(F.col("label").alias("known"), F.col("plain").alias("_known")), "_known")
    return asked.join(back, F.col("plain") == F.col("_asked")).select("label", "known", "distance")
