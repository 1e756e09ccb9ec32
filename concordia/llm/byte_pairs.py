"""Byte-pair encoding and decoding of whole corpora, one pair index per batch of text.

Each batch's distinct pieces of text are laid end to end as symbols. An index
maps every pair of neighbouring symbols that the tokenizer merges to all its
positions; the pairs are applied in ascending rank, each at all its positions
at once, and only the pairs next to a merge are entered anew.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .words import pieces, text_bytes

#: How byte-level tokenizers split a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Bytes of text whose pieces share one index.
BATCH = 1 << 20
_NONE = np.int32(2**31 - 1)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _Index(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class BytePairs:
    """A byte-level BPE tokenizer read from the text of its JSON file."""

    def __init__(self, content: str):
        file = json.loads(content)
        vocabulary, letters = file["model"]["vocab"], _byte_letters()
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.of_byte = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        tokens = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            tokens[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            tokens[number] = token.encode()
        self.spelled = laid_out(tokens)
        merges = [x.split(" ") if isinstance(x, str) else x for x in file["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self.doubles = {k for k, (a, b) in enumerate(merges) if a == b}
        self.split = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(regex.escape(x) for x in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NONE)

    def merge(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Apply all merges to ``symbols`` in place; ``last`` marks each word's last symbol. Returns which positions remain."""
        n = len(symbols)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[last] = -1
        before[1:][last[:-1]] = -1
        rank = np.full(n, _NONE, np.int32)
        inner = np.flatnonzero(~last)
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        inner = inner[rank[inner] != _NONE].astype(np.int32)
        inner = inner[np.argsort(rank[inner], kind="stable")]
        first = np.searchsorted(rank[inner], np.arange(len(self.merged) + 1))
        added: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting = np.flatnonzero(np.diff(first)).tolist()
        present = set(waiting)
        live = np.ones(n, bool)
        while waiting:
            now = heapq.heappop(waiting)
            present.discard(now)
            at = inner[first[now] : first[now + 1]]
            if more := added.pop(now, None):
                at = np.concatenate([at, *more])
            at = at[rank[at] == now]
            if now in self.doubles and len(at) > 1:
                at = np.unique(at)
                joined = np.concatenate([[False], after[at[:-1]] == at[1:]])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(joined, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            far = after[gone]
            symbols[at], live[gone], rank[gone], after[at] = self.merged[now], False, _NONE, far
            right = far >= 0
            before[far[right]] = at[right]
            near = before[at]
            rank[at] = _NONE
            touched = np.concatenate([at[right], near[near >= 0]])
            if len(touched):
                fresh = self._rank(symbols[touched], symbols[after[touched]])
                rank[touched] = fresh
                order = np.argsort(fresh, kind="stable")
                fresh, touched = fresh[order], touched[order]
                edges = [0, *(np.flatnonzero(fresh[1:] != fresh[:-1]) + 1).tolist(), len(fresh)]
                for a, b, r in zip(edges, edges[1:], fresh[edges[:-1]].tolist(), strict=False):
                    if r == _NONE:
                        break
                    added[r].append(touched[a:b])
                    if r not in present:
                        present.add(r)
                        heapq.heappush(waiting, r)
        return live

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens written out in a text get their own ids.

        A text is cut at its spaces where that cannot change how the pattern
        splits it: between two characters that are not white space.
        """
        heads, index, whole, plans = _Index(), _Index(), _Index(), []
        for text in texts:
            plan = []
            for k, part in enumerate(self.specials.split(text) if self.specials and any(x in text for x in self.special) else [text]):
                if k % 2:
                    plan.append((-1, [self.special[part]], ""))
                elif part:
                    head, *rest = part.split(" ")
                    plan.append((heads[head], np.fromiter(map(index.__getitem__, rest), np.int64, len(rest)), part))
            plans.append(plan)
        uneven_head = np.array([x[-1:].isspace() for x in heads], bool)
        uneven = np.array([not x or x[0].isspace() or x[-1].isspace() for x in index], bool)
        words, chunks, sizes = _Index(), [], []
        for chunk in [*heads, *(" " + x for x in index)]:
            found = [chunk] if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()) else self.split.findall(chunk)
            chunks += [words[x] for x in found]
            sizes.append(len(found))
        shift, rows = len(heads), []
        for plan in plans:
            for k, (head, rest, part) in enumerate(plan):
                if head >= 0 and (uneven[rest].any() or len(rest) and uneven_head[head]):
                    plan[k] = (-2, len(sizes), "")
                    found = self.split.findall(part)
                    chunks += [words[x] for x in found]
                    sizes.append(len(found))
        tokens, bounds = self._encode_words(list(words))
        starts, chunks = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), np.array(chunks, np.int64)
        of_chunk = spread(tokens, bounds, chunks)
        bounds = np.concatenate([[0], np.cumsum(bounds[chunks + 1] - bounds[chunks])])[starts]
        for plan in plans:
            parts = [np.zeros(0, np.int32)]
            for head, rest, _ in plan:
                parts.append(np.array(rest, np.int32) if head == -1 else spread(of_chunk, bounds, np.array([rest]) if head == -2 else np.concatenate([[head], rest + shift])))
            rows.append(np.concatenate(parts))
        return rows

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [x.encode() for x in words]
        ends = np.cumsum([0, *map(len, raw)])
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        last = np.zeros(len(symbols), bool)
        last[ends[1:] - 1] = True
        live = self.merge(symbols, last)
        return symbols[live], np.concatenate([[0], np.cumsum(live)])[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of token ids, special tokens included; broken characters become U+FFFD."""
        return next(joined(ids, np.array([0, len(ids)]), *self.spelled)).decode("utf-8", "replace")


def laid_out(items: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All items' bytes in one array, and where each begins and ends."""
    return np.frombuffer(b"".join(items), np.uint8), np.cumsum([0, *map(len, items)])


def joined(ids: np.ndarray, rows: np.ndarray, values: np.ndarray, bounds: np.ndarray):
    """For each row of ids, the bytes that its ids stand for, one after the other."""
    for first, last in pieces(rows, 1 << 18):
        own = ids[rows[first] : rows[last]].astype(np.int64)
        content = spread(values, bounds, own).tobytes()
        ends = np.concatenate([[0], np.cumsum(bounds[own + 1] - bounds[own])])[rows[first : last + 1] - rows[first]]
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            yield content[a:b]


def spread(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ``values`` between ``bounds[r]`` and ``bounds[r + 1]`` of each row r in ``rows``, one after the other."""
    sizes = bounds[rows + 1] - bounds[rows]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[rows] - ends + sizes, sizes)]


@lru_cache(maxsize=2)
def tokenizer(content: str) -> BytePairs:
    """One tokenizer per worker process and file."""
    return BytePairs(content)


def encoded_pieces(coder, column: pa.Array):
    """(first, last, ids) of each range of texts that ``coder`` encodes together: about ``BATCH`` bytes."""
    _, offsets = text_bytes(column)
    for first, last in pieces(offsets, BATCH):
        yield first, last, coder.encode([x or "" for x in column[first:last].to_pylist()])


def encode_texts(docs: DataFrame, content: str) -> DataFrame:
    """(doc_id, ids) of every row: the token ids of its whole text.

    ``content`` is the text of a byte-level BPE tokenizer's JSON file. A null
    or empty text has no ids. Rows keep their number and repeats; columns other
    than doc_id and text are not looked at.
    """

    def encode(batches):
        coder = tokenizer(content)
        for batch in batches:
            for first, last, ids in encoded_pieces(coder, batch.column(1)):
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, content: str) -> DataFrame:
    """(doc_id, ids, text) of every row of (doc_id, ids): the text that its ids stand for; null ids give an empty text."""

    def decode(batches):
        coder = tokenizer(content)
        for batch in batches:
            texts = [x.decode("utf-8", "replace") for x in joined(*_id_rows(batch.column(1)), *coder.spelled)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def _id_rows(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a list column and each row's bounds in them; a null row is empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _digests(ids: np.ndarray, rows: np.ndarray, numbers: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """SHA-256 of each row's ids, written in decimal with commas between them."""
    return pa.array([hashlib.sha256(x[:-1]).hexdigest() for x in joined(ids, rows, *numbers)], pa.string())


def round_trips(docs: DataFrame, content: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row: its text encoded, and decoded again.

    The digests compare tokenizations without storing them. Both ways run in one
    worker, a piece of the texts at a time, so only digests leave it. Nulls, empty
    texts and repeats are as in ``encode_texts``.
    """

    def digest(batches):
        coder, numbers = tokenizer(content), laid_out([b"%d," % i for i in range(1 << 17)])
        for batch in batches:
            for first, last, found in encoded_pieces(coder, batch.column(1)):
                rows, ids = np.concatenate([[0], np.cumsum([len(x) for x in found])]), np.concatenate(found)
                del found
                texts = (hashlib.sha256(x.decode("utf-8", "replace").encode()).hexdigest() for x in joined(ids, rows, *coder.spelled))
                columns = [pa.array(np.diff(rows)), _digests(ids, rows, numbers), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return both results' digests."""
    return round_trips(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
