"""Near-duplicate documents by an exact Jaccard join on word shingles.

All shingles have one global order, rarest first. It decides two things: which
few shingles of a document two similar documents must share one of (its
rarest), and how sets are cut into fragments whose overlaps are counted apart
and summed per pair. Candidate pairs come in two steps. First every document is
compared with one hub per shared shingle, which joins up tight groups of copies
with work in proportion to their size. Only documents that are not yet known
to be connected are then paired.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import components
from .membership import bloom_blocks, may_contain
from .storage import stored
from .words import LOWER, mixed, pieces, rolling_sums, shingles, span_hashes, text_bytes, word_spans

#: Slots of the frequency sketch: 4 MB as 32-bit counts, whatever the size of the corpus.
SLOTS = 1 << 20
#: Documents per group of one shingle before the group is split.
GROUP = 100_000
#: Fragments into which the global order is cut.
FRAGMENTS = 4
#: 64-bit words of the smallest parity bitmaps; larger sets have twice as many until there is a bit for each shingle.
PARITY = 8
#: Bytes of text whose words are hashed at once.
PIECE = 1 << 18
#: Words of the filter that holds back documents without a candidate partner: 1 MB.
BLOCKS = 1 << 17


def document_sets(column: pa.Array, width: int):
    """Yield each text's row number and its distinct shingle hashes in ascending order; A-Z are read as a-z."""
    data, offsets = text_bytes(column)
    for first, last in pieces(offsets, PIECE):
        raw, bounds = LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        starts, ends, counts = word_spans(raw, bounds)
        runs, sizes = shingles(span_hashes(rolling_sums(raw), starts, ends), counts, width)
        at = 0
        for k, size in enumerate(sizes):
            found = np.sort(runs[at : at + size])
            at += size
            yield first + k, found[np.concatenate([[True], found[1:] != found[:-1]])] if size else found


def _label(found: np.ndarray) -> np.uint64:
    """A number that stands for one set of shingles."""
    return mixed(np.array([mixed(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(found))]))[0]


def _parity(found: np.ndarray) -> np.ndarray:
    """A bitmap in which each shingle turns one bit over: two sets differ in at least as many shingles as their bitmaps in bits."""
    size = 64 * PARITY
    while size < len(found):
        size *= 2
    odd = np.bincount((found >> np.uint64(32)).astype(np.int64) % size, minlength=size) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int) -> str:
    """Whether the parity bitmaps of x and y differ in few enough bits; one twice as long is folded first, and longer ones are not compared."""
    short, long = "if(size(x.parity) <= size(y.parity), x.parity, y.parity)", "if(size(x.parity) <= size(y.parity), y.parity, x.parity)"
    folded = f"zip_with(slice({long}, 1, size({short})), slice({long}, size({short}) + 1, size({short})), (p, q) -> p ^ coalesce(q, 0L))"
    differ = f"aggregate(zip_with({short}, {folded}, (p, q) -> bit_count(p ^ q)), 0, (s, n) -> s + n)"
    return f"size({long}) > 2 * size({short}) or {100 + percent} * {differ} <= {100 - percent} * (x.n + y.n)"


@dataclass(frozen=True)
class Order:
    """A global order of shingles, rarest first: by slot count in a fixed-size sketch, then by hash."""

    counts: np.ndarray
    cuts: np.ndarray

    def ranked(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``found`` (ascending hashes) in global order, and each one's slot count."""
        seen = self.counts[(found & np.uint64(SLOTS - 1)).astype(np.int64)]
        order = np.argsort(seen, kind="stable")
        return found[order], seen[order]


def shingle_order(docs: DataFrame, width: int, fragments: int = FRAGMENTS) -> Order:
    """Count shingles of all documents into the sketch, adding up the tasks' counts over a tree of groups."""
    block = SLOTS // 16

    def count(batches):
        total = np.zeros(SLOTS, np.int32)
        for batch in batches:
            for _, found in document_sets(batch.column(0), width):
                np.add.at(total, (found & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        yield pa.RecordBatch.from_pydict({"block": np.arange(16, dtype=np.int32), "counts": [x.tobytes() for x in total.reshape(16, block)]})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(block, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), np.int32)
        return pa.table({"part": table["part"][:1], "block": table["block"][:1], "counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})

    parts = docs.select("text").mapInArrow(count, "block int, counts binary").select(F.spark_partition_id().alias("part"), "block", "counts")
    left = max(docs.rdd.getNumPartitions(), 1)
    while True:
        left = -(-left // 256)
        parts = parts.withColumn("part", F.expr("cast(part div 256 as int)")).groupBy("part", "block").applyInArrow(add, "part int, block int, counts binary")
        if left == 1:
            break
    counts = np.zeros((16, block), np.int32)
    for row in stored(parts).collect():
        counts[row["block"]] = np.frombuffer(row["counts"], np.int32)
    counts = counts.ravel()
    ordered = np.sort(counts).astype(np.int64)
    mass = np.cumsum(ordered)
    cuts = ordered[np.minimum(np.searchsorted(mass, mass[-1] * np.arange(1, fragments) / fragments), SLOTS - 1)]
    return Order(counts, cuts)


def _set_labels(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, label, parity) of every row; label is null without words."""

    def label(batches):
        for batch in batches:
            n, labels, parity = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.uint64), []
            for k, found in document_sets(batch.column(1), width):
                n[k], labels[k] = len(found), _label(found) if len(found) else 0
                parity.append(_parity(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(labels.view(np.int64), mask=n == 0), pa.array(parity, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "label", "parity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, n_shingles bigint, label bigint, parity array<bigint>")


def _rare_shingles(docs: DataFrame, order: Order, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each distinct set: two sets as similar as asked share at least one of them.

    ``room`` counts the set's shingles from this one on in global order. Equal
    sets are given once per task. ``parts`` is over 1 for shingles in so many
    documents that their group is split, by ``part``.
    """

    def choose(batches):
        done = set()
        for batch in batches:
            out = []
            for _, found in document_sets(batch.column(0), width):
                n = len(found)
                if not n or (label := _label(found)) in done:
                    continue
                done.add(label)
                ranked, seen = order.ranked(found)
                k = n - -(-percent * n // 100) + 1
                parts = (seen[:k] // GROUP + 1).astype(np.int32)
                out.append((ranked[:k], np.full(k, label, np.uint64), np.full(k, n, np.int32), np.arange(n, n - k, -1, dtype=np.int32), parts, (int(label >> np.uint64(33)) % parts).astype(np.int32)))
            if out:
                columns = [np.concatenate(x) for x in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in columns], ["shingle", "label", "n", "room", "parts", "part"])

    return docs.select("text").mapInArrow(choose, "shingle bigint, label bigint, n int, room int, parts int, part int")


def _can_link(percent: int, a: str = "a.", b: str = "b.") -> str:
    """Two sets whose first common shingle is this one can still share enough."""
    return f"{100 + percent} * least({a}room, {b}room) >= {percent} * ({a}n + {b}n)"


def _similar(docs: DataFrame, labels: DataFrame, pairs: DataFrame, order: Order, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set labels that are as similar as asked, by summing the overlaps of their fragments.

    Pairs whose parity bitmaps already differ in too many bits are left out
    before any set is fetched.
    """
    sets = labels.where("label is not null").groupBy("label").agg(F.first("n_shingles").alias("n"), F.first("parity").alias("parity"))
    pairs = stored(
        pairs.join(sets.alias("x"), F.expr("a = x.label")).join(sets.alias("y"), F.expr("b = y.label"))
        .where(_may_be_similar(percent)).select("a", "b")
    )
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("label")).distinct()
    chosen = stored(labels.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("doc_id")).join(wanted, "label", "left_semi").select("doc_id"))
    texts = docs.select("doc_id", "text").where(may_contain(bloom_blocks(chosen, ["doc_id"], BLOCKS), [F.col("doc_id")], BLOCKS)).join(chosen.distinct(), "doc_id", "left_semi").select("text")

    def cut(batches):
        for batch in batches:
            out = []
            for _, found in document_sets(batch.column(0), width):
                if len(found):
                    label = _label(found).view(np.int64)
                    ranked, seen = order.ranked(found)
                    edges = [0, *np.searchsorted(seen, order.cuts, side="right"), len(found)]
                    out += [(label, len(found), k, ranked[i:j].view(np.int64)) for k, (i, j) in enumerate(zip(edges, edges[1:], strict=False)) if j > i]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())), strict=True)],
                    ["label", "n", "fragment", "shingles"],
                )

    parts = stored(texts.mapInArrow(cut, "label bigint, n int, fragment int, shingles array<bigint>"))
    one = parts.select(F.col("label").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("shingles").alias("of_a"))
    two = parts.select(F.col("label").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("shingles").alias("of_b"))
    return (
        pairs.join(one, "a").join(two, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
        .groupBy("a", "b", "fragment").agg(F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"), F.max("shared").alias("shared"))
        .groupBy("a", "b").agg(F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"), F.sum("shared").alias("shared"))
        .where(f"{100 + percent} * shared >= {percent} * (n_a + n_b)").select("a", "b")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; a shorter text is one
    shingle. Texts without words, and null texts, link with nothing. Rows that
    share a doc_id are one node. A row without a doc_id has no component.
    Columns other than doc_id and text are not looked at.
    """
    labels = stored(_set_labels(docs, width))
    order = shingle_order(docs, width)
    group = Window.partitionBy("shingle", "part")
    rare = stored(
        _rare_shingles(docs, order, width, percent)
        .withColumn("size", F.count("*").over(group))
        .withColumn("hub", F.max(F.struct((F.col("room") / F.col("n")).alias("share"), "label", "n", "room")).over(group))
        .withColumn("crowded", F.expr("size > 2 or parts > 1"))
        .where(f"crowded or size = 2 and label <> hub.label and {_can_link(percent, '', 'hub.')}").drop("size")
    )
    hubs = rare.where("parts > 1").groupBy("shingle").agg(F.max("hub").alias("b")).join(rare.where("parts > 1").select("shingle", F.col("hub").alias("a")).distinct(), "shingle").select("a", "b")
    to_hub = rare.select(F.struct("label", "n", "room").alias("a"), F.col("hub").alias("b")).unionAll(hubs.select(F.struct("a.label", "a.n", "a.room").alias("a"), "b"))
    ordered = [F.least("a.label", "b.label").alias("a"), F.greatest("a.label", "b.label").alias("b")]
    first = stored(to_hub.where("a.label <> b.label").where(_can_link(percent)).select(*ordered).distinct())
    links = stored(_similar(docs, labels, first, order, width, percent))

    known = components(links)
    placed = rare.where("crowded").join(known.withColumnRenamed("node", "label"), "label", "left").select("shingle", "n", "room", "label", F.coalesce("component", "label").alias("component"))
    open_ = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
    placed = stored(placed.join(open_, "shingle", "left_semi"))
    rest = (
        placed.alias("a").join(placed.alias("b"), F.expr(f"a.shingle = b.shingle and a.label < b.label and a.component <> b.component and {_can_link(percent)}"))
        .select(F.col("a.label").alias("a"), F.col("b.label").alias("b")).distinct().join(first, ["a", "b"], "left_anti")
    )
    links = links.unionAll(_similar(docs, labels, stored(rest), order, width, percent))

    least = labels.where("label is not null and doc_id is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    same = labels.where("doc_id is not null").join(least, "label", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("least"))
    ends = links.join(least.withColumnRenamed("label", "a").withColumnRenamed("least", "x"), "a").join(least.withColumnRenamed("label", "b").withColumnRenamed("least", "y"), "b")
    found = components(ends.select(F.col("x").alias("a"), F.col("y").alias("b")))
    placed = same.join(found.withColumnRenamed("node", "least"), "least", "left").select("doc_id", "n_shingles", F.coalesce("component", "least").alias("component_id"))
    return placed.unionAll(labels.where("doc_id is null").selectExpr("doc_id", "n_shingles", "doc_id as component_id"))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without documents that are near-duplicates of one with a smaller doc_id; rows without a doc_id stay."""
    copies = near_duplicates(docs, width, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(read_table(spark, folder, "documents"))
