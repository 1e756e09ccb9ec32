"""Merkle proofs against a plain in-memory tree, on rows made up for these tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from concordia.llm import merkle_manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def plain_digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return plain_digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def plain_tree(nodes):
    """Root of the nodes, and for each node the (left, right) siblings of every level."""
    around, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            around[k].append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
        nodes, at = [plain_digest(nodes[k : k + 8]) for k in range(0, len(nodes), 8)], [place // 8 for place in at]
    return nodes[0], around


def plain_proofs(rows, claim):
    """Proofs of rows (doc_id, source, lang, n_chars, text) where ``claim`` gives the text that is presented."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0], plain_leaf(r)))
        trees[name] = plain_tree([plain_leaf(r) for r in groups[name]])
    root, above = plain_tree([trees[name][0] for name in names])
    out = []
    for name, upper in zip(names, above, strict=True):
        for row, own in zip(groups[name], trees[name][1], strict=True):
            node = plain_leaf((*row[:4], claim(row)))
            for left, right in own + upper:
                node = plain_digest([left, node, right])
            out.append((row[0], plain_leaf(row), trees[name][0], root, plain_digest(x for pair in own + upper for x in pair), node, node == root))
    return sorted(out)


def test_proofs_of_many_and_large_trees(spark):
    rows = [(k, "s", "en", k % 7, f"Text {k}") for k in range(4200)]
    rows += [(k, None, f"x{k}", None, "É a" if k % 2 else None) for k in range(5000, 9200)]
    rows += [(k, "", None, 1, "") for k in range(9300, 9309)] + [(9400, "s", "", 1, "A"), (9400, "s", "", 1, "A"), (9400, "s", "", 2, "a")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, source string, lang string, n_chars int, text string, tree string")
    found = merkle_manifest.prove_documents(docs.repartition(5), F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    def claim(row):
        return row[4].lower() if row[4] and row[0] % 2 == 0 else row[4]
    assert sorted(tuple(r) for r in found.collect()) == plain_proofs(rows, claim)


@pytest.mark.parametrize("count", [0, 1])
def test_proofs_of_tiny_tables(spark, count):
    docs = spark.createDataFrame([(5, "s", "en", 1, "A")], "doc_id bigint, source string, lang string, n_chars int, text string").limit(count)
    found = [tuple(r) for r in merkle_manifest.prove_documents(docs, F.col("text")).collect()]
    assert found == plain_proofs([(5, "s", "en", 1, "A")], lambda row: row[4])[:count]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_document_proofs(spark, data_dir, name):
    from zlib import crc32

    def claim(row):
        changed = row[4] is not None and crc32(str(row[0]).encode()) % 3 == 0
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]) if changed else row[4]

    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}/documents.parquet").select(*FIELDS).collect()]
    assert sorted(tuple(r) for r in merkle_manifest.document_proofs(spark, f"{data_dir}/{name}").collect()) == plain_proofs(rows, claim)
