"""A Merkle manifest of a table: one digest vouches for all rows, and each row has a proof.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of a
last tree. Every ``FAN`` consecutive nodes are hashed into one. The manifest is
a store of records, from a digest to its children's digests. A proof is found
by descent from the root: the digits of a leaf's rank name the child to follow,
the other children are collected, and the path is reversed at the end.

The work goes in bundles of ``LEVELS`` levels. A bundle starts from at most
``FAN ** LEVELS`` nodes, however large its tree is, and each further pass has that
many times fewer rows. Only ids and digests are shuffled, never the rows themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import written

FAN = 8
LEVELS = 4
BUNDLE = FAN**LEVELS

RECORD = "tree string, part bigint, under string, level int, digest string, children array<string>"
ENTRY = "subroot string, before array<string>, after array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes before it, so that no two rows look alike; '-' for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Manifest:
    """Leaves with their tree and rank, the records of each pass from the leaves up, and the root."""

    leaves: DataFrame
    passes: list[DataFrame]
    top: Manifest | None
    root: str | None


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Store ``rows`` with their rank, from 0, within their tree by ``order``."""
    stored = written(rows.orderBy("tree", *order).withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.spark_partition_id()))
    runs = stored.groupBy("tree", "_task").agg(F.min("_at").alias("_start"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("tree").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("tree").alias("_tree"), F.col("_task").alias("_run"), (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_start")).alias("_shift"))
    placed = stored.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_task") == F.col("_run")))
    return placed.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("rank"))


def _fold(table: pa.Table) -> pa.Table:
    """The records of one bundle, from its nodes up; a lone leaf is its own record, without children."""
    nodes = [row["digest"] for row in sorted(table.select(["rank", "digest"]).to_pylist(), key=lambda row: row["rank"])]
    tree, part, levels = (table[name][0].as_py() for name in ("tree", "part", "levels"))
    found = [] if levels else [(0, nodes[0], [])]
    for level in range(levels):
        runs = [nodes[k : k + FAN] for k in range(0, len(nodes), FAN)]
        nodes = [digest("".join(run)) for run in runs]
        found += [(level, node, run) for node, run in zip(nodes, runs, strict=True)]
    rows = [{"tree": tree, "part": part, "under": nodes[0], "level": level, "digest": node, "children": run} for level, node, run in found]
    return pa.Table.from_pylist(rows, pa.schema([("tree", pa.string()), ("part", pa.int64()), ("under", pa.string()), ("level", pa.int32()), ("digest", pa.string()), ("children", pa.list_(pa.string()))]))


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The records of every pass over ``leaves`` (tree, rank, digest), from the leaves up."""
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("_n"))
    height = F.coalesce(*[F.when(F.col("_n") <= FAN**k, F.lit(k)) for k in range(21)])
    sizes = written(sizes.select(F.col("tree").alias("_tree"), height.alias("_height")))
    highest = sizes.agg(F.max("_height")).first()[0]
    nodes, passes = leaves.select("tree", "rank", "digest"), []
    for done in range(0, max(highest or 0, 1), LEVELS):
        left = F.least(F.col("_height") - done, F.lit(LEVELS))
        bundles = nodes.join(sizes.where((F.col("_height") > done) | F.lit(done == 0)), F.col("tree").eqNullSafe(F.col("_tree"))).select(
            "tree", F.expr(f"rank div {BUNDLE}").alias("part"), "rank", "digest", left.alias("levels"))
        passes.append(written(bundles.groupBy("tree", "part").applyInArrow(_fold, RECORD)))
        nodes = tops(passes[-1]).withColumnRenamed("part", "rank")
    return passes


def tops(records: DataFrame) -> DataFrame:
    """The root of every bundle: tree, part and digest."""
    return records.where("digest = under").select("tree", "part", "digest").distinct()


def build_manifest(leaves: DataFrame, order: list[str]) -> Manifest:
    """The manifest of ``leaves``, which have tree, digest and what ``order`` names and else is needed later.

    Equal rows are leaves of their own. Trees rank by name, null first.
    """
    placed = ranked(leaves, [*order, "digest"])
    passes = build_trees(placed)
    roots = reduce(DataFrame.unionAll, [tops(p).join(later, F.col("tree").eqNullSafe(F.col("_tree")), "left_anti") for p, later in zip(passes, _later(passes), strict=True)])
    over = ranked(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top = build_trees(over)
    row = tops(top[-1]).first()
    return Manifest(placed, passes, Manifest(over, top, None, None), row["digest"] if row else None)


def _later(passes: list[DataFrame]) -> list[DataFrame]:
    """For each pass, the trees that the next one goes on with."""
    names = [p.select(F.col("tree").alias("_tree")).distinct() for p in passes[1:]]
    return [*names, passes[0].select(F.col("tree").alias("_tree")).limit(0)]


def _walks(requests: list[dict], records: list[dict]) -> Iterator[tuple[dict, dict, str, list[str], list[str]]]:
    """For each request its bundle's entry, the digest at its place, and the other children around the path, lowest level first."""
    entry = next((r for r in records if r["digest"] is None), None)
    store = {r["digest"]: r["children"] for r in records if r["digest"] is not None}
    levels = 1 + max((r["level"] for r in records if r["children"]), default=-1)
    for request in requests:
        node, before, after = entry["under"], [], []
        for level in reversed(range(levels)):
            children, at = store[node], request["rank"] // FAN**level % FAN
            before.append("".join(children[:at]))
            after.append("".join(children[at + 1 :]))
            node = children[at]
        yield request, entry, node, before[::-1] + entry["before"], after[::-1] + entry["after"]


def _descend(requests: DataFrame, records: DataFrame, entries: DataFrame, walk, schema: str) -> DataFrame:
    """Apply ``walk`` to the requests (tree, rank, ...) of each bundle with its records and its entry from above."""
    both = records.select("tree", "part", "under", "level", "digest", "children").unionByName(entries, allowMissingColumns=True)
    asked = requests.withColumn("part", F.expr(f"rank div {BUNDLE}"))
    return asked.groupBy("tree", "part").cogroup(both.groupBy("tree", "part")).applyInArrow(walk, schema)


def _lower_entries(requests: pa.Table, records: pa.Table) -> pa.Table:
    rows = []
    for request, entry, node, before, after in _walks(requests.to_pylist(), records.to_pylist()):
        rows.append({"tree": request["name"], "part": request["next"], "under": node, "subroot": entry["subroot"] or node, "before": before, "after": after})
    texts = pa.list_(pa.string())
    return pa.Table.from_pylist(rows, pa.schema([("tree", pa.string()), ("part", pa.int64()), ("under", pa.string()), ("subroot", pa.string()), ("before", texts), ("after", texts)]))


def _entries_below(passes: list[DataFrame], entries: DataFrame) -> DataFrame:
    """Take the entries of whole trees down to the bundles that hold their leaves."""
    for upper, lower in zip(passes[:0:-1], passes[-2::-1], strict=True):
        # Trees that end below this pass wait with their entry as it is.
        asked = tops(lower).select("tree", F.col("part").alias("rank"), F.col("tree").alias("name"), F.col("part").alias("next"))
        here = upper.select(F.col("tree").alias("_tree")).distinct()
        match = F.col("tree").eqNullSafe(F.col("_tree"))
        found = _descend(asked.join(here, match, "left_semi"), upper, entries.join(here, match, "left_semi"), _lower_entries, f"tree string, part bigint, under string, {ENTRY}")
        entries = written(found.unionByName(entries.join(here, match, "left_anti")))
    return entries


def prove_leaves(manifest: Manifest, key: str = "doc_id") -> DataFrame:
    """The proof of every leaf, checked against the root.

    Returns the leaf's ``key``, leaf, subroot, root, proof_sha256 (the digest of all
    other children on the way to the root, level by level), folded_root (the root that
    follows from the leaf's claim and these children) and verified. The claim is
    the column ``claimed`` of the leaves, or the leaf itself where that is null.
    """
    root, spark = manifest.root, manifest.leaves.sparkSession
    types = dict(manifest.leaves.dtypes)
    schema = f"`{key}` {types[key]}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if root is None:
        return spark.createDataFrame([], schema)
    start = spark.createDataFrame([("", 0, root, None, [], [])], f"tree string, part bigint, under string, {ENTRY}")
    top = manifest.top
    over = top.leaves.select("tree", "rank", "name", F.lit(0).cast("bigint").alias("next"))
    trees = _descend(over, top.passes[0], _entries_below(top.passes, start).withColumn("subroot", F.lit(None).cast("string")), _lower_entries, f"tree string, part bigint, under string, {ENTRY}")
    entries = _entries_below(manifest.passes, written(trees))

    def prove(requests: pa.Table, records: pa.Table) -> pa.Table:
        rows = []
        for request, entry, leaf, before, after in _walks(requests.to_pylist(), records.to_pylist()):
            node = request["claimed"] or leaf
            for left, right in zip(before, after, strict=True):
                node = digest(left + node + right)
            proof = digest("".join(left + right for left, right in zip(before, after, strict=True)))
            rows.append((request[key], leaf, entry["subroot"], root, proof, node, node == root))
        names = [key, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
        kinds = [requests.schema.field(key).type, *[pa.string()] * 5, pa.bool_()]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True) if rows else [[]] * 7, kinds, strict=True)], names)

    asked = manifest.leaves.select("tree", "rank", key, "claimed")
    return _descend(asked, manifest.passes[0], entries, prove, schema)


def prove_documents(documents: DataFrame, claims: Column) -> DataFrame:
    """Build the manifest of ``documents``, a tree for each lang, and prove every row.

    ``claims`` is the text that a row's holder presents as the document's; the
    row is verified only if it leads to the same root. Nulls are values of their own.
    Rows with equal doc_id and lang are ordered by their digest. Columns other than
    doc_id, source, lang, n_chars and text are ignored.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents.select(
        F.col("lang").alias("tree"), "doc_id", row_digest([F.col(c) for c in (*fields, "text")]).alias("digest"),
        F.when(~claims.eqNullSafe(F.col("text")), row_digest([*[F.col(c) for c in fields], claims])).alias("claimed"))
    return prove_leaves(build_manifest(leaves, ["doc_id"]))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents; every third one, by the checksum of its id, is checked with its text in lower case."""
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return prove_documents(read_table(spark, folder, "documents"), F.when(changed, lower).otherwise(F.col("text")))
