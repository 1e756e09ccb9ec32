"""Mixing sources to target weights by pivotal rounding of fractional copy numbers.

A source that should fill 130 % of its own size takes each document 1.3 times:
once for certain, and a second time for three documents in ten. Which ones is
settled in pairs: of two documents with open fractions one hands over mass to
the other until a fraction is 0 or 1. Documents meet neighbours of like size
first, so a source's total hardly moves. Groups of bounded size are settled in
parallel, and the one fraction that each leaves open goes on to the next level
of a tree of groups. All choices come from hashes of the ids, so another run
makes the same ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import written
from .words import mixed, pieces, text_bytes, word_spans

#: Documents settled in one group of the first level, about.
GROUP = 50_000
#: Open fractions that meet in one group of each further level.
FAN_IN = 256


def count_words(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words of every row's text, 0 for a null."""

    def count(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            sizes = [word_spans(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[2] for a, b in pieces(offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))], ["doc_id", "source", "size"])

    kinds = [docs.schema[c].dataType.simpleString() for c in ("doc_id", "source")]
    return docs.select("doc_id", "source", "text").mapInArrow(count, f"doc_id {kinds[0]}, source {kinds[1]}, size bigint")


def source_targets(sizes: dict, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> dict:
    """Words to take from each source, by source, from the sources' sizes.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target ends at ``most`` times its source; what
    lies above is shared out again by weight until no target is too high.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in sorted(full, key=names.index))
        open_ -= full
    return targets


def settle(fractions: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Round ``fractions`` in place of neighbours: all but one at most end as 0 or 1, and their sum stays.

    ``keys`` are 64-bit numbers that decide at random; each fraction is the
    chance of its document to end as 1.
    """
    out = fractions.astype(float).copy()
    open_ = np.flatnonzero((out > 0) & (out < 1))
    level = 0
    while len(open_) > 1:
        level += 1
        even = len(open_) // 2 * 2
        a, b = open_[0:even:2], open_[1:even:2]
        x, y = out[a], out[b]
        both = x + y
        chance = (mixed(keys[a] ^ mixed(keys[b] + np.uint64(level))) >> np.uint64(11)).astype(float) / 2.0**53
        over = both >= 1
        first = chance < np.where(over, (1 - y) / np.where(over, 2 - both, 1), x / both)
        high, low = np.where(over, 1.0, both), np.where(over, both - 1, 0.0)
        out[a], out[b] = np.where(first, high, low), np.where(first, low, high)
        out[np.abs(out - np.round(out)) < 1e-9] = np.round(out[np.abs(out - np.round(out)) < 1e-9])
        open_ = open_[(out[open_] > 0) & (out[open_] < 1)]
    return out


def round_copies(rows: DataFrame) -> DataFrame:
    """Turn fractional copy numbers into whole ones.

    ``rows`` has doc_id, source, size and rate (copies wanted); the result has
    copies instead of rate. Per source, the sum of copies is that of the rates,
    up to one document.
    """
    kinds = [rows.schema[c].dataType.simpleString() for c in ("doc_id", "source")]
    schema = f"doc_id {kinds[0]}, source {kinds[1]}, size bigint, key bigint, part bigint, whole bigint, open double"

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("key", "ascending")])
        settled = settle(table["open"].to_numpy(), table["key"].to_numpy().view(np.uint64))
        whole = table["whole"].to_numpy() + (settled >= 1)
        return table.set_column(5, "whole", pa.array(whole)).set_column(6, "open", pa.array(np.where(settled >= 1, 0.0, settled)))

    counts = rows.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("parts")).withColumnRenamed("source", "of")
    level = rows.join(counts, F.expr("source <=> of")).select(
        "doc_id", "source", "size", F.xxhash64("doc_id").alias("key"), F.expr("pmod(xxhash64(doc_id, 1), parts)").alias("part"),
        F.floor("rate").alias("whole"), F.expr("rate - floor(rate)").alias("open"),
    )
    most = counts.agg(F.max("parts")).first()[0] or 1
    done = []
    while True:
        level = written(level.groupBy("source", "part").applyInArrow(join, schema))
        if most == 1:
            done.append(level)
            break
        done.append(level.where("open = 0"))
        level, most = level.where("open > 0").withColumn("part", F.expr(f"part div {FAN_IN}")), -(-most // FAN_IN)
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    last = F.expr("(shiftright(xxhash64(key, 2), 11) & 9007199254740991) / 9007199254740992D < open").cast("bigint")
    return out.select("doc_id", "source", "size", (F.col("whole") + last).alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target and copies.

    Sizes are words; ``source_targets`` sets each source's target. A document
    is taken at most ``most`` times, rounded up. Rows with the same doc_id and
    source, and a source's rows without a doc_id, are one document here. An
    empty source has target 0 and its documents count 0 copies.
    """
    sized = written(count_words(docs).groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    kind = sized.schema["source"].dataType.simpleString()
    plan = sized.sparkSession.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "of string, source_size bigint, target double").withColumn("of", F.col("of").cast(kind))
    rated = sized.join(plan, F.expr("source <=> of")).select("doc_id", "source", "size", F.expr("if(source_size > 0, target / source_size, 0D)").alias("rate"))
    copies = round_copies(rated)
    return copies.join(plan, F.expr("source <=> of")).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it."""
    taken = mix_sources(docs, weights, share, most).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
    return (
        docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]) & docs["source"].eqNullSafe(taken["_source"]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))).select(*[docs[c] for c in docs.columns])
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from each document."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
