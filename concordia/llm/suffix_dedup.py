"""Remove passages that documents share with earlier ones, byte by byte.

Every window of ``WIDTH`` bytes holds an anchor: a 16-byte string picked by its
hash alone, so that equal windows hold equal anchors. Only anchors are
exchanged between tasks, about one per seventeen bytes. Where the whole
surroundings of an anchor occur in an earlier document, all windows around it
go at once. Where they differ but may still share a window, at the edges of
passages, the surrounding bytes are fetched and their suffixes are sorted:
multikey quicksort down to a shallow depth, then blind tries for suffixes that
still agree. A window reaches at least ``SIDE`` bytes beyond its anchor on one
side, so only anchors that agree there meet: a common string in otherwise
different texts costs no comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import read_table
from .byte_pairs import spread
from .storage import text_volume, written
from .words import mixed, pieces, rolling_sums, span_hashes, text_bytes

#: Length of the strings that may not occur in an earlier document.
WIDTH = 50
ANCHOR = 16
#: Bytes that two windows with a common anchor must share on one side of it at least.
SIDE = (WIDTH - ANCHOR) // 2
#: Bytes of text for each group of anchors that is matched at once.
GROUP_BYTES = 16 << 20
#: Bytes of text whose anchors a task finds at once.
FIND_BYTES = 12 << 20
#: Anchors whose surroundings are sorted at once, but for one that more documents share.
SLICE = 1 << 14
#: Bytes of prefix that multikey quicksort compares, a word of 8 at a time.
SHALLOW = 16

HALF = np.uint64(2**24 - 1)


def _slide(x: np.ndarray, n: int, f) -> np.ndarray:
    """``f`` (minimum or maximum) over every ``n`` neighbours."""
    w = 1
    while w * 2 <= n:
        x, w = f(x[:-w], x[w:]), w * 2
    return f(x[: len(x) - (n - w)], x[n - w :]) if n > w else x


def anchors(raw: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The anchors of documents laid end to end: row, place, hash, and hashes of 48 bits of what lies around them.

    ``around`` covers everything that windows with the anchor can reach. The lower half of
    ``sides`` covers the ``SIDE`` bytes on its left, the upper half those on its right.
    """
    n, reach = len(raw), WIDTH - ANCHOR
    if n < WIDTH:
        return {k: np.zeros(0, np.int64) for k in ("row", "place", "hash", "around", "sides")}
    sums, at = rolling_sums(raw), np.arange(n - ANCHOR + 1)
    start, end = np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(bounds[1:], np.diff(bounds))
    hashes = span_hashes(sums, at, at + ANCHOR)
    hashes[end[: len(at)] < at + ANCHOR] = np.uint64(2**64 - 1)
    least = _slide(hashes, reach + 1, np.minimum)
    least[end[: len(least)] < np.arange(len(least)) + WIDTH] = 0
    edge = np.zeros(reach, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), reach + 1, np.maximum) == hashes)
    at = at[(end[at] >= at + ANCHOR) & (end[at] - start[at] >= WIDTH)]
    low, high = np.maximum(at - reach, start[at]), np.minimum(at + WIDTH, end[at])
    left = span_hashes(sums, np.maximum(at - SIDE, start[at]), at)
    right = span_hashes(sums, at + ANCHOR, np.minimum(at + ANCHOR + SIDE, end[at]))
    whole = span_hashes(sums, low, high) ^ mixed((at - low).astype(np.uint64))
    return {
        "row": np.searchsorted(bounds, at, side="right") - 1,
        "place": at - start[at],
        "hash": hashes[at],
        "around": whole & np.uint64(2**48 - 1),
        "sides": (left & HALF) | ((right & HALF) << np.uint64(24)),
    }


def _pack(x: np.ndarray) -> bytes:
    """Numbers of 48 bits in planes of 16 bits; planes of zeros compress to nothing."""
    return np.ascontiguousarray(x.astype(np.uint64).view(np.uint16).reshape(-1, 4).T[:3]).tobytes()


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    out = []
    for x in column:
        read = np.frombuffer(x.as_buffer(), np.uint16).reshape(3, -1)
        full = np.zeros((read.shape[1], 4), np.uint16)
        full[:, :3] = read.T
        out.append(full.view(np.uint64).ravel())
    return np.concatenate(out)


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    out = np.ones(len(columns[0]), bool)
    if len(out):
        out[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return out


def _first(new: np.ndarray) -> np.ndarray:
    """For each sorted row, the place of its group's first row."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _windows(place: np.ndarray, size: np.ndarray, least: np.ndarray | int = 0, most: np.ndarray | int = WIDTH - ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all bytes in windows that hold the anchor at ``place`` of a text of ``size`` bytes, after ``least`` to ``most`` bytes."""
    return np.maximum(place - most, 0), np.minimum(place - least, size - WIDTH) + WIDTH


_FOUND = "doc_id bigint, size int, first int, last int, anchor bigint"


def _found(doc: np.ndarray, size: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray | None = None) -> pa.Table:
    none = pa.nulls(len(doc), pa.int64()) if anchor is None else pa.array(anchor.view(np.int64))
    return pa.table([pa.array(doc, pa.int64()), *(pa.array(x.astype(np.int32)) for x in (size, first, last)), none], ["doc_id", "size", "first", "last", "anchor"])


def _exchanged_anchors(docs: DataFrame, groups: int) -> DataFrame:
    """Anchors of all documents by group of hashes, packed.

    Where a task sees the same surroundings in several documents, only the one
    with the smallest id goes on to the group; what the others lose is settled
    on the spot and only passes through.
    """

    def some_at_once(batches):
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            for a, b in pieces(text_bytes(batch.column(1))[1], FIND_BYTES):
                yield batch.slice(a, b - a)

    def find(batches):
        for batch in some_at_once(batches):
            data, offsets = text_bytes(batch.column(1))
            ids, sizes = batch.column(0).to_numpy(), np.diff(offsets).astype(np.int32)
            parts = [anchors(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) | {"base": a} for a, b in pieces(offsets)]
            if not parts:
                continue
            row = np.concatenate([x["row"] + x["base"] for x in parts])
            place, hashes, around, sides = (np.concatenate([x[k] for x in parts]).astype(np.uint64) for k in ("place", "hash", "around", "sides"))
            del parts
            key = hashes & np.uint64(2**48 - 1)
            order = np.lexsort((ids[row], around, key)) if len(row) else np.zeros(0, np.int64)
            row, place, key, around, sides, group = row[order], place[order], key[order], around[order], sides[order], (hashes[order] >> np.uint64(48)) % np.uint64(groups)
            again = ids[row] > ids[row[_first(_new(key, around, sides))]] if len(row) else np.zeros(0, bool)
            first, last = _windows(place[again].astype(np.int64), sizes[row[again]])
            done = merge_spans(row[again], first, last)
            keep = np.flatnonzero(~again)
            keep = keep[np.argsort(group[keep], kind="stable")]
            edges = np.searchsorted(group[keep], np.arange(groups + 1))
            aside = int(mixed(np.array([len(key)], np.uint64))[0] % np.uint64(groups))
            for g in range(groups):
                own = keep[edges[g] : edges[g + 1]]
                spans = done if g == aside else tuple(x[:0] for x in done)
                if len(own) or len(spans[0]):
                    used, index = np.unique(np.concatenate([row[own], spans[0]]), return_inverse=True)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "part": pa.array([g], pa.int32()), "ids": pa.array([ids[used]], pa.list_(pa.int64())), "sizes": pa.array([sizes[used]], pa.list_(pa.int32())),
                            "keys": [_pack(key[own])], "around": [_pack(around[own])], "sides": [_pack(sides[own])], "rows": [_pack(index[: len(own)])], "places": [_pack(place[own])],
                            "gone": [_pack(np.concatenate([index[len(own) :], spans[1], spans[2]]))],
                        }
                    )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(find, "part int, ids array<bigint>, sizes array<int>, keys binary, around binary, sides binary, rows binary, places binary, gone binary")


def _match(table: pa.Table) -> pa.Table:
    """What one group of anchors settles, and the anchors whose surroundings have to be compared."""
    counts = [len(x) for x in table["ids"]]
    ids, sizes = (np.concatenate([x.values.to_numpy() for x in table[c]]) for c in ("ids", "sizes"))
    base = np.concatenate([[0], np.cumsum(counts)])[:-1]
    per = [len(x.as_buffer()) // 6 for x in table["keys"]]
    row = _unpack(table["rows"]).astype(np.int64) + np.repeat(base, per)
    key, around, sides, place = _unpack(table["keys"]), _unpack(table["around"]), _unpack(table["sides"]), _unpack(table["places"]).astype(np.int64)
    out = []
    for k, x in enumerate(table["gone"]):
        if len(x.as_buffer()):
            r, a, b = _unpack(pa.chunked_array([[x.as_py()]])).astype(np.int64).reshape(3, -1)
            out.append(_found(ids[r + base[k]], sizes[r + base[k]], a, b))
    order = np.lexsort((ids[row], around, key))
    row, key, around, sides, place = row[order], key[order], around[order], sides[order], place[order]
    doc = ids[row]
    new = _new(key, around, sides)
    again = doc > doc[_first(new)] if len(doc) else np.zeros(0, bool)
    first, last = _windows(place[again], sizes[row[again]])
    out.append(_found(doc[again], sizes[row[again]], first, last))
    # Of rows with equal surroundings the first stands for all; it needs a look if another one shares a whole side.
    one = np.flatnonzero(~again)
    for right in (0, 1):
        own = one[place[one] <= sizes[row[one]] - WIDTH + SIDE - 1] if right else one[place[one] >= SIDE]
        side = (sides[own] >> np.uint64(24 * right)) & HALF
        order = np.lexsort((side, key[own]))
        own, side = own[order], side[order]
        starts = np.flatnonzero(_new(key[own], side))
        if len(own):
            shared = np.minimum.reduceat(doc[own], starts) != np.maximum.reduceat(doc[own], starts)
            shared = np.repeat(shared, np.diff(np.append(starts, len(own))))
            own, side = own[shared], side[shared]
        # The lowest bit tells the side on which they agree.
        asked = mixed(key[own] + mixed(side)) & ~np.uint64(1) | np.uint64(right)
        out.append(_found(doc[own], sizes[row[own]], place[own], place[own], asked))
    return pa.concat_tables(out)


def merge_spans(row: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite spans of the same row that overlap or touch."""
    if not len(row):
        return row, first, last
    order = np.lexsort((first, row))
    row, first, last = row[order].astype(np.int64), first[order].astype(np.int64), last[order].astype(np.int64)
    # Ends are lifted by row, so that one running maximum serves all rows.
    lift = (np.cumsum(_new(row)) - 1) * (int(last.max()) + 2)
    reach = np.maximum.accumulate(last + lift)
    new = np.ones(len(row), bool)
    new[1:] = first[1:] + lift[1:] > reach[:-1]
    new |= _new(row)
    ends = np.append(np.flatnonzero(new)[1:], len(row)) - 1
    return row[new], first[new], (reach - lift)[ends]


def shared_strings(buffer: np.ndarray, starts: np.ndarray, group: np.ndarray, doc: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Which of the ``width``-byte strings at ``starts`` also start in a smaller ``doc`` of their ``group``.

    Deep-shallow sorting: strings are split by words of 8 bytes down to
    ``SHALLOW``; groups that still agree go into blind tries. A trie compares
    each string in full with one leaf only and then files it by the length that
    the two share and the byte that follows.
    """
    found = np.zeros(len(starts), bool)
    eight = np.lib.stride_tricks.sliding_window_view(np.concatenate([buffer, np.zeros(8, np.uint8)]), 8)
    at, depth = np.arange(len(starts)), 0
    while depth < SHALLOW and len(at):
        word = eight[starts[at] + depth].view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((word, group[at]))
        at, word = at[order], word[order]
        new = _new(group[at], word)
        part = np.cumsum(new) - 1
        more = np.bincount(part)[part] > 1
        at, part = at[more], part[more]
        group = group.copy()
        group[at] = part
        depth += 8
    rest = np.lib.stride_tricks.sliding_window_view(np.concatenate([buffer, np.zeros(width, np.uint8)]), width - depth)
    while len(at):
        order = np.lexsort((doc[at], group[at]))
        at = at[order]
        leaf = at[_first(_new(group[at]))]
        for a in range(0, len(at), 1 << 18):
            own = slice(a, a + (1 << 18))
            mine, other = rest[starts[at[own]] + depth], rest[starts[leaf[own]] + depth]
            differ = mine != other
            lcp = np.where(differ.any(axis=1), differ.argmax(axis=1), width - depth)
            byte = np.where(lcp < width - depth, mine[np.arange(len(mine)), np.minimum(lcp, width - depth - 1)], 0)
            filed = np.stack([lcp, byte], axis=1) if a == 0 else np.concatenate([filed, np.stack([lcp, byte], axis=1)])
        # The leaf has the smallest doc of its group, so equal strings of other documents are copies of it.
        equal = filed[:, 0] == width - depth
        found[at[equal]] = doc[at[equal]] > doc[leaf[equal]]
        at, filed, parent = at[~equal], filed[~equal], group[at[~equal]]
        branch = (parent.astype(np.int64) * (width + 1) + filed[:, 0]) * 256 + filed[:, 1]
        _, part = np.unique(branch, return_inverse=True)
        more = np.bincount(part, minlength=1)[part] > 1 if len(part) else np.zeros(0, bool)
        group = group.copy()
        group[at] = part
        at = at[more]
    return found


def _compare(table: pa.Table) -> pa.Table:
    """Return the spans around one group of anchors that occur in smaller documents, some anchors at a time."""
    table = table.take(np.argsort(table["anchor"].to_numpy(), kind="stable"))
    anchor = table["anchor"].to_numpy()
    edges, cuts = [*np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor)], [0]
    for edge, after in zip(edges, [*edges[1:], len(anchor)], strict=True):
        if after - cuts[-1] > SLICE or edge == len(anchor):
            cuts.append(edge)
    return pa.concat_tables([_compare_slice(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:], strict=False) if b > a])


def _compare_slice(table: pa.Table) -> pa.Table:
    """Sort the suffixes around some anchors."""
    buffer, bounds = text_bytes(table["context"])
    doc, size, first = (table[c].to_numpy() for c in ("doc_id", "size", "first"))
    left = table["reach"].to_numpy()
    anchor = np.unique(table["anchor"].to_numpy(), return_inverse=True)[1]
    count = np.diff(bounds) - WIDTH + 1
    row = np.repeat(np.arange(len(doc)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    shared = shared_strings(buffer, bounds[row] + step, anchor[row].astype(np.int64) * WIDTH + (left[row] - step), doc[row])
    row, start = row[shared], first[row[shared]] + step[shared]
    row, start, end = merge_spans(row, start, start + WIDTH)
    return _found(doc[row], size[row], start, end)


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with a column _packed, the compressed text, in place of text, and its length in bytes as _size."""
    kept = [c for c in docs.columns if c != "text"]

    def pack(batches):
        codec = pa.Codec("zstd", compression_level=1)
        for batch in batches:
            texts = [x.as_buffer() if x.is_valid else None for x in batch.column(len(kept)).cast(pa.large_binary())]
            packed = pa.array([None if x is None else codec.compress(x, asbytes=True) for x in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array([0 if x is None else len(x) for x in texts], pa.int32()), packed], [*kept, "_size", "_packed"])

    schema = StructType(docs.select(*kept).schema.fields + StructType.fromDDL("_size int, _packed binary").fields)
    return docs.select(*kept, "text").mapInArrow(pack, schema)


def _text(packed: pa.Scalar, size: int, codec: pa.Codec) -> np.ndarray:
    return np.frombuffer(codec.decompress(packed.as_buffer(), size), np.uint8) if size else np.zeros(0, np.uint8)


def _surroundings(docs: DataFrame, asked: DataFrame, groups: int) -> DataFrame:
    """The bytes that windows with each asked anchor can reach if they hold the whole side on which it agrees with others."""
    lists = asked.groupBy(F.col("doc_id").alias("_doc"), F.col("size").alias("_bytes")).agg(F.collect_list(F.struct("first", "anchor")).alias("_asked"))
    texts = _packed(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")).join(lists, F.expr("doc_id = _doc and _size = _bytes"))

    def cut(batches):
        codec = pa.Codec("zstd")
        for batch in batches:
            for doc, size, packed, wanted in zip(*(batch.column(k) for k in range(4)), strict=True):
                place, anchor = (wanted.values.field(k).to_numpy() for k in (0, 1))
                raw = _text(packed, size.as_py(), codec)
                right = anchor & 1
                low, high = _windows(place.astype(np.int64), len(raw), np.where(right, 0, SIDE), np.where(right, SIDE - 1, WIDTH - ANCHOR))
                bounds = np.stack([low, high], axis=1).ravel()
                content = spread(raw, bounds, np.arange(0, len(bounds), 2)[: len(place)])
                offsets = np.concatenate([[0], np.cumsum(high - low)]).astype(np.int32)
                context = pa.Array.from_buffers(pa.binary(), len(place), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(content.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(((anchor.view(np.uint64) >> np.uint64(1)) % np.uint64(groups)).astype(np.int32)), pa.array(anchor), pa.array(np.full(len(place), doc.as_py())),
                     pa.array(np.full(len(place), len(raw), np.int32)), pa.array(low.astype(np.int32)), pa.array((place - low).astype(np.int32)), context],
                    ["part", "anchor", "doc_id", "size", "first", "reach", "context"],
                )

    return texts.select("doc_id", "_size", "_packed", "_asked").mapInArrow(cut, "part int, anchor bigint, doc_id bigint, size int, first int, reach int, context binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes of each document in strings of ``WIDTH`` bytes that also start in a document with a smaller id.

    Columns: doc_id, size (the text's bytes), first and last (span, end
    exclusive). Spans of a document may overlap.
    """
    groups = text_volume(docs) // GROUP_BYTES + 1
    found = written(_exchanged_anchors(docs, groups).groupBy("part").applyInArrow(_match, _FOUND))
    compared = _surroundings(docs, found.where("anchor is not null"), groups).groupBy("part").applyInArrow(_compare, _FOUND)
    return found.where("anchor is null").unionAll(compared).drop("anchor")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated bytes removed from the texts, and the removed spans as _spans.

    Removing starts and ends at bytes, so a character that is cut in two is
    dropped from the text as well; ``_kept`` has the exact bytes. A null text
    stays null. Rows without a doc_id neither lose bytes nor count as earlier
    documents, and rows that share a doc_id do not count as earlier for one
    another.
    """
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("_doc"), F.col("size").alias("_bytes")).agg(F.collect_list(F.struct("first", "last")).alias("_gone"))
    # The other columns travel in one, so their names cannot clash with those used here.
    row = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row"), "text")
    joined = _packed(row).join(spans, F.expr("doc_id = _doc and _size = _bytes"), "left").select("_row", "_size", "_packed", "_gone")

    def remove(batches):
        codec, n = pa.Codec("zstd"), 1
        for batch in batches:
            texts, raws, spans = [], [], []
            for size, packed, gone in zip(*(batch.column(n + k) for k in range(3)), strict=True):
                raw, union = _text(packed, size.as_py(), codec) if packed.is_valid else np.zeros(0, np.uint8), []
                if gone.is_valid:
                    first, last = (gone.values.field(k).to_numpy() for k in (0, 1))
                    _, first, last = merge_spans(np.zeros(len(first), np.int64), first, last)
                    union = [{"first": a, "last": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                    raw = np.concatenate([raw[a:b] for a, b in zip([0, *last], [*first, len(raw)], strict=True)])
                raws.append(raw.tobytes())
                texts.append(raws[-1].decode("utf-8", "ignore") if packed.is_valid else None)
                spans.append(union)
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array(texts, pa.string()), pa.array(raws, pa.binary()), pa.array(spans, kind)], ["_row", "text", "_kept", "_spans"])

    schema = StructType(row.select("_row").schema.fields + StructType.fromDDL("text string, _kept binary, _spans array<struct<first:bigint,last:bigint>>").fields)
    return joined.mapInArrow(remove, schema).select("_row.*", "text", "_kept", "_spans")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    rest = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("_spans", F.lit(0).cast("bigint"), lambda a, x: a + x["last"] - x["first"])
    return rest.select("doc_id", (F.octet_length("_kept") + gone).alias("n_bytes"), gone.alias("n_removed"), F.size("_spans").cast("bigint").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))
