"""Score documents with a probabilistic suffix tree of words learned from the corpus.

The tree predicts each word from the words before it. A context is kept if training has it
often enough and what follows it is distributed differently from what follows
the next shorter context. It is only tried if both its shorter parts were kept, so the tree
grows level by level until no context passes; nothing else limits its depth or size.

Texts are read once and stored in parts, as numbers of words. For each level, a part sends its
contexts, with the words after them, to where they are added up and judged, and gets back the
totals of its own strings only. What a part was told is stored beside it, so that no level is
worked out twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import for_a_while, stored, text_volume
from .words import LOWER, mixed, pieces, rolling_sums, span_hashes, text_bytes, word_spans

#: Times that a context must occur in training.
LEAST_COUNT = 8
#: Divergence, in nats, of what follows a context from what follows the next shorter one that makes it worth keeping.
LEAST_DIVERGENCE = 0.01
#: Bytes of text that are counted and looked up together, and parts whose strings one task adds up.
GROUP_BYTES = 6 << 20
PARTS_ADDED = 3
#: Groups of parts, or of shares, that take their turn in each step, so that only one group's rows are in shuffle files at a time.
TURNS = 3
#: Occurrences from which a context's next words are added up in several places, so that no task gets all of them.
COMMON = 1 << 20
#: How tables between levels are written; their numbers are compressed already.
SMALL = {"compression": "none"}
#: Symbols that open and close a text.
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NOBODY = -1
#: Bits of a word's number where it is joined with its context's.
_WORD = np.uint64(36)
#: What parts send and are told: packed numbers by level and kind. Kinds from 0 on are shares of the range of hashes.
ROWS = "_part bigint, level int, kind int, data binary"
_ROWS = pa.schema([("_part", pa.int64()), ("level", pa.int32()), ("kind", pa.int32()), ("data", pa.binary())])
#: Kinds of stored rows: each place's string with the places, and words per text with whether it is learned from.
_STRINGS, _TEXTS = -1, -2


class Level(NamedTuple):
    """Strings of one length that end at ``places``, the places whose context is tried.

    ``seen`` counts each string in training, and ``before`` its context, the string without the
    last symbol. ``follow`` counts the different symbols after the context, 0 if it was not kept.
    """

    places: np.ndarray
    seen: np.ndarray
    before: np.ndarray
    follow: np.ndarray


class Common(NamedTuple):
    """Contexts that occur ``least`` times or more: by level, their sorted hashes and the ``follow`` of each."""

    least: int
    levels: dict[int, tuple[np.ndarray, np.ndarray]]


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of 64-bit values, compressed byte by byte: all lowest bytes first and without the highest ones that are 0 everywhere."""
    raw = []
    for values in arrays:
        planes = -(-int(values.view(np.uint64).max(initial=0)).bit_length() // 8)
        raw += [len(values).to_bytes(8, "little"), bytes([planes]), values.view(np.uint8).reshape(-1, 8).T[:planes].tobytes()]
    whole = b"".join(raw)
    return len(whole).to_bytes(8, "little") + pa.compress(whole, "zstd", asbytes=True)


def _unpacked(packed: pa.Buffer) -> list[np.ndarray]:
    raw = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8].to_pybytes(), "little"), "zstd"), np.uint8)
    arrays, at = [], 0
    while at < len(raw):
        n, planes = int.from_bytes(raw[at : at + 8].tobytes(), "little"), int(raw[at + 8])
        out = np.zeros((n, 8), np.uint8)
        at += 9
        for k in range(planes):
            out[:, k] = raw[at : at + n]
            at += n
        arrays.append(out.view(np.int64).ravel())
    return arrays


def _joined(rows: pa.ChunkedArray) -> tuple[list[list[np.ndarray]], list[np.ndarray]]:
    """The arrays of each row, and those of all rows one after the other."""
    found = [_unpacked(x.as_buffer()) for x in rows]
    return found, [np.concatenate(x) for x in zip(*found, strict=True)]


def _table(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True) if rows else [[]] * 4, _ROWS, strict=True)], schema=_ROWS)


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' symbols, each text between a start and an end, and the number of words per text."""
    data, offsets = text_bytes(texts)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in pieces(offsets):
        raw = LOWER[data[offsets[first] : offsets[last]]]
        starts, ends, n = word_spans(raw, offsets[first : last + 1] - offsets[first])
        hashes.append(span_hashes(rolling_sums(raw), starts, ends))
        counts.append(n)
    counts = np.concatenate(counts)
    last = np.cumsum(counts + 2) - 1
    own, inner = np.zeros(int((counts + 2).sum()), np.uint64), np.ones(int((counts + 2).sum()), bool)
    own[last - counts - 1], own[last] = _START, _END
    inner[last - counts - 1] = inner[last] = False
    own[inner] = np.concatenate(hashes)
    return own, counts


def _cuts(keys: np.ndarray, shares: int) -> list[tuple[int, int, int]]:
    """Each share of the range of hashes that has any of the sorted ``keys``, with the first and the end of them."""
    edges = np.array([k * 2**64 // shares for k in range(1, shares)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [(share, a, b) for share, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]


def _gathered(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``least`` bytes or more, except for the last."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= least:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _in_parts(shares: int):
    """Store texts in parts, and send how often each word occurs."""

    def split(batches):
        number = count(TaskContext.get().partitionId() << 32)
        for batch in _gathered(batches, GROUP_BYTES):
            _, offsets = text_bytes(batch.column(2))
            for first, last in pieces(offsets, 2 * GROUP_BYTES):
                texts, part = batch.slice(first, last - first), next(number)
                train = texts.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
                own, counts = _symbols(texts.column(2))
                words, which = np.unique(own, return_inverse=True)
                n = np.bincount(which, np.repeat(train, counts + 2), len(words)).astype(np.int64)
                rows = [(part, 0, share, _packed(np.diff(words[a:b], prepend=np.uint64(0)), n[a:b])) for share, a, b in _cuts(words, shares)]
                table = _table([*rows, (part, 0, _STRINGS, _packed(which.astype(np.int64), np.ones(len(which), np.int64))), (part, 0, _TEXTS, _packed(counts, train))])
                ids = pa.array([None] * (len(table) - 1) + [texts.column(0).to_pylist()], pa.list_(batch.column(0).type))
                yield from table.append_column("ids", ids).to_batches()

    return split


def _number_words(shares: int):
    """Add up the words of one share over all parts, and tell each part their numbers and totals.

    Frequent words have small numbers; all that training lacks are number 0. One more
    answer, to no part, has the sum over the words, their number and how many occur once.
    """

    def add(sent: pa.Table) -> pa.Table:
        found, (_, n) = _joined(sent["data"])
        words, which = np.unique(np.concatenate([np.cumsum(x[0].view(np.uint64), dtype=np.uint64) for x in found]), return_inverse=True)
        totals = np.bincount(which, n).astype(np.int64)
        share, numbers = sent["kind"][0].as_py(), np.zeros(len(words), np.int64)
        numbers[np.argsort(-totals, kind="stable")] = np.arange(len(words)) * shares + share + 1
        numbers[totals == 0] = 0
        real = totals[words != _START]
        sums = np.array([real.sum(), np.count_nonzero(real), np.count_nonzero(real == 1)])
        answers = np.split(which, np.cumsum([len(x[0]) for x in found])[:-1])
        return _table([*((part, 0, share, _packed(numbers[x], totals[x])) for part, x in zip(sent["_part"].to_pylist(), answers, strict=True)), (_NOBODY, 0, share, _packed(sums))])

    return add


class _Part:
    """What is stored of a part and what it was told, by level."""

    def __init__(self, table: pa.Table, common: Common):
        self.number, self.common = table["_part"][0].as_py(), common
        self.places, self.seen, self.follow = {}, {}, {}
        levels, kinds, told, strings = table["level"].to_numpy(), table["kind"].to_numpy(), {}, {}
        for k in np.lexsort((kinds, levels)).tolist():
            level, kind, found = int(levels[k]), kinds[k], _unpacked(table["data"][k].as_buffer())
            if kind >= 0:
                told.setdefault(level, []).append(found)
            elif kind == _TEXTS:
                self.counts, self.train = found
            else:
                strings[level], self.places[level] = found[0], np.cumsum(found[1]) - (level == 0)
        for level, which in strings.items():
            first, second = (np.concatenate(x)[which] for x in zip(*told.pop(level), strict=True)) if level in told else (which, which)
            if level:
                self.seen[level], self.follow[level] = first, second
            else:
                self.own, self.seen[0] = first.view(np.uint64), second

    def weights(self, places: np.ndarray) -> np.ndarray:
        return np.repeat(self.train.astype(np.int8), self.counts + 2)[places]

    def starts(self) -> np.ndarray:
        """Where texts start; these places are never predicted."""
        return np.cumsum(self.counts + 2) - self.counts - 2

    def rows(self, depth: int, places: np.ndarray) -> np.ndarray:
        """Where ``places`` are among those of a level."""
        if not depth:
            return places
        row = np.zeros(len(self.own), np.int32)
        row[self.places[depth]] = np.arange(len(self.places[depth]))
        return row[places]

    def keys(self, depth: int, places: np.ndarray) -> np.ndarray:
        """Hashes of the strings of ``depth`` + 1 symbols that end at ``places``."""
        key = mixed(self.own[places - depth] * _STEP)
        for k in range(depth - 1, -1, -1):
            key = mixed(key * _STEP + self.own[places - k])
        return key

    def level(self, depth: int) -> Level:
        """The strings of ``depth`` + 1 symbols; it takes the level before as well."""
        places, seen = self.places[depth], self.seen[depth]
        if not depth:
            return Level(places, seen, np.zeros(len(places), np.int64), np.ones(len(places), np.int64))
        before, follow = self.seen[depth - 1][self.rows(depth - 1, places - 1)], self.follow[depth]
        often = np.flatnonzero(before >= self.common.least)
        if len(often):
            keys, different = self.common.levels[depth]
            follow = follow.copy()
            follow[often] = different[np.searchsorted(keys, self.keys(depth - 1, places[often] - 1))]
        return Level(places, seen, before, follow)

    def tried(self, last: Level) -> np.ndarray:
        """Places whose context is tried that is one symbol longer than those of ``last``: both its shorter parts were kept."""
        kept, often = np.zeros(len(self.own), bool), np.zeros(len(self.own), bool)
        kept[last.places], often[last.places] = last.follow > 0, (last.follow > 0) & (last.seen >= LEAST_COUNT)
        kept[self.starts()] = False
        return np.flatnonzero(kept[1:] & often[:-1]) + 1


def _count(depth: int, shares: int, tokens: int, common: Common):
    """Send a part's contexts of ``depth`` symbols, each with how often training has which words after it.

    With each context goes the log likelihood of these words by the shorter context. A
    common context is sent in pieces, by the words' numbers, and its hash with them.
    """

    def count_strings(table: pa.Table) -> pa.Table:
        part = _Part(table, common)
        last = part.level(depth - 1)
        places = part.tried(last)
        at, weight, words = part.rows(depth - 1, places), part.weights(places), part.own[places]
        logs = weight * np.log(np.maximum(last.seen[at], 1) / (last.before[at] if depth > 1 else tokens))
        whole, often = part.keys(depth - 1, places - 1), last.seen[part.rows(depth - 1, places - 1)] // common.least
        contexts, of = np.unique(whole + words % (often + 1).astype(np.uint64) * _STEP, return_inverse=True)
        hashes = np.zeros(len(contexts), np.uint64)
        hashes[of[often > 0]] = whole[often > 0]
        logs = np.bincount(of, logs, len(contexts)).astype(float)
        strings, which = np.unique(of.astype(np.uint64) << _WORD | words, return_inverse=True)
        n, ends = np.bincount(which, weight, len(strings)).astype(np.int64), np.searchsorted(strings, np.arange(len(contexts) + 1, dtype=np.uint64) << _WORD)
        words = strings & ((np.uint64(1) << _WORD) - np.uint64(1))
        rows = [
            (part.number, depth, share, _packed(np.diff(contexts[a:b], prepend=np.uint64(0)), hashes[a:b], logs[a:b], np.diff(ends[a : b + 1]), words[ends[a] : ends[b]], n[ends[a] : ends[b]]))
            for share, a, b in _cuts(contexts, shares)
        ]
        return _table([*rows, (part.number, depth, _STRINGS, _packed(which.astype(np.int64), np.diff(places, prepend=0)))])

    return count_strings


def _worth(n: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Whether contexts that occur ``n`` times are kept; ``gain`` sums c * log(c) over the counts c of what follows, less the shorter context's log likelihood."""
    return gain / np.maximum(n, 1) - np.log(np.maximum(n, 1)) >= LEAST_DIVERGENCE


def _judge(sent: pa.Table) -> pa.Table:
    """Add up the contexts of one share over all parts, and tell each part the totals of its strings and the different symbols after kept contexts.

    One more answer, to no part, has the number of kept contexts and the sums of the pieces of common ones.
    """
    found, (_, own_hashes, own_logs, sizes, words, n) = _joined(sent["data"])
    contexts, of = np.unique(np.concatenate([np.cumsum(x[0].view(np.uint64), dtype=np.uint64) for x in found]), return_inverse=True)
    strings, which = np.unique(np.repeat(of, sizes).astype(np.uint64) << _WORD | words.view(np.uint64), return_inverse=True)
    totals, at = np.bincount(which, n, len(strings)).astype(np.int64), (strings >> _WORD).astype(np.int64)
    n, follow = np.bincount(at, totals, len(contexts)), np.bincount(at, totals > 0, len(contexts)).astype(np.int64)
    gain = np.bincount(at, totals * np.log(np.maximum(totals, 1)), len(contexts)) - np.bincount(of, own_logs.view(float), len(contexts))
    hashes = np.zeros(len(contexts), np.int64)
    hashes[of] = own_hashes
    kept, split = _worth(n, gain) & (hashes == 0), hashes != 0
    told = np.where(kept, follow, 0)[at]
    level, share = sent["level"][0].as_py(), sent["kind"][0].as_py()
    answers = np.split(which, np.cumsum([len(x[4]) for x in found])[:-1])
    sums = _packed(np.array([np.count_nonzero(kept)]), hashes[split], n[split].astype(np.int64), gain[split], follow[split])
    return _table([*((part, level, share, _packed(totals[x], told[x])) for part, x in zip(sent["_part"].to_pylist(), answers, strict=True)), (_NOBODY, level, share, sums)])


def _sums(added: DataFrame) -> list[np.ndarray]:
    """The answers to no part, one after the other."""
    rows = [_unpacked(pa.py_buffer(bytes(r["data"]))) for r in added.where(F.col("_part") == _NOBODY).select("data").collect()]
    return [np.concatenate(x) for x in zip(*rows, strict=True)]


def _judge_common(hashes: np.ndarray, n: np.ndarray, gain: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common contexts' sorted hashes and the different symbols after each, 0 if it is not kept, from the sums of their pieces."""
    keys, which = np.unique(hashes.view(np.uint64), return_inverse=True)
    n, gain, follow = (np.bincount(which, x, len(keys)) for x in (n, gain.view(float), follow))
    return keys, np.where(_worth(n, gain), follow, 0).astype(np.int64)


def chances(levels: Iterable[Level], tokens: int, once: int) -> np.ndarray:
    """Probability of the symbol at each place after its longest kept context.

    Without context a known symbol has its share of the training tokens, less what is
    set aside for all unknown words together, which are one symbol. Each kept context
    adds the probability by the shorter one to its counts, weighed by how many
    different symbols follow it. So the probabilities of all next symbols add up to 1.
    """
    levels = iter(levels)
    unknown, seen = (once + 1) / (tokens + once + 1), next(levels).seen
    chance = np.where(seen > 0, (1 - unknown) * seen / max(tokens, 1), unknown)
    for level in levels:
        use = level.follow > 0
        at, follow = level.places[use], level.follow[use]
        chance[at] = (level.seen[use] + follow * chance[at]) / (level.before[use] + follow)
    return chance


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Rows for which ``train`` is true, or null, are learned from. Tokens are the
    words, with A-Z in lower case, and one end per document; n_known of them
    occur in training documents, which have train_tokens in all. ``base_score``
    adds up log10((c + 1) / (N + V + 1)) over the tokens, c being a token's count,
    N all and V the different tokens in training. ``score`` is the log10
    probability of the text by the suffix tree, for which all unknown words are
    one symbol. A null text counts as empty. Repeated rows are scored, and learned from, as
    often as they occur, with or without an id.
    """
    shares = text_volume(docs) // GROUP_BYTES // PARTS_ADDED + 1
    identity = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(train, F.lit(True)).alias("_train"), "text")
    common, turns = Common(COMMON, {}), min(shares, TURNS)

    def exchanged(sending: list[DataFrame], add: Callable[[pa.Table], pa.Table]) -> tuple[DataFrame, DataFrame]:
        """What parts keep of a level, and what they are told."""
        with ExitStack() as tables:
            sent = reduce(DataFrame.unionAll, [tables.enter_context(for_a_while(x, **SMALL)) for x in sending])
            shared = in_turns(sent.where("kind >= 0").select(*_ROWS.names), F.col("kind"))
            added = reduce(DataFrame.unionAll, [stored(x.groupBy("kind").applyInArrow(add, ROWS), **SMALL) for x in shared])
            return stored(sent.where("kind < 0"), **SMALL), added

    def in_turns(rows: DataFrame, key: Column) -> list[DataFrame]:
        return [rows.where(F.pmod(key, F.lit(turns)) == k) for k in range(turns)]

    own, added = exchanged([rows.mapInArrow(_in_parts(shares), f"{ROWS}, ids array<{identity}>")], _number_words(shares))
    tokens, different, once = np.sum([np.zeros(3, np.int64), *(x.reshape(-1, 3).sum(axis=0) for x in _sums(added))], axis=0).tolist()
    ids, told, depth = own.where(F.col("kind") == _TEXTS), own.drop("ids").unionAll(added.where(F.col("_part") != _NOBODY)), 1
    while True:
        # A part needs its words and the two levels before.
        near = in_turns(told.where((F.col("level") >= depth - 2) | (F.col("level") == 0)), F.hash("_part"))
        own, added = exchanged([x.groupBy("_part").applyInArrow(_count(depth, shares, max(tokens, 1), common), ROWS) for x in near], _judge)
        kept, *split = _sums(added) or [np.zeros(0, np.int64)] * 5
        common.levels[depth] = _judge_common(*split)
        if not kept.sum() and not common.levels[depth][1].any():
            break
        told = told.unionAll(own).unionAll(added.where(F.col("_part") != _NOBODY))
        depth += 1

    def score(texts: pa.Table, table: pa.Table) -> pa.Table:
        part = _Part(table, common)
        inner = np.ones(len(part.own), bool)
        inner[part.starts()] = False
        seen, scores = part.seen[0][inner], np.log10(chances(map(part.level, range(depth)), tokens, once)[inner])
        ends = np.concatenate([[0], np.cumsum(part.counts + 1)])
        sums = [np.add.reduceat(x, ends[:-1]) for x in (np.ones(len(seen), np.int64), (seen > 0).astype(np.int64), np.log10((seen + 1) / (tokens + different + 1)), scores)]
        return pa.table([texts["ids"].combine_chunks().flatten(), pa.array(part.train == 0), *sums[:2], np.full(len(part.counts), tokens), *sums[2:]], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = f"doc_id {identity}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    pairs = zip(in_turns(ids.select("_part", "ids"), F.hash("_part")), in_turns(told, F.hash("_part")), strict=True)
    return reduce(DataFrame.unionAll, [stored(x.groupBy("_part").cogroup(y.groupBy("_part")).applyInArrow(score, schema)) for x, y in pairs])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    return score_texts(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
