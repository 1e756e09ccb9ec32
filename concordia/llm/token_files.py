"""Token ids in Parquet files that can be read selectively.

Documents lie in ascending doc_id order over all files. Ids are a list column
with dictionary encoding; doc_id and n_tokens are delta-encoded. Row groups are
small and pages short, and their statistics are in the files' page indexes, so
a reader that wants a few documents, or no tokens at all, skips the rest.
"""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .byte_pairs import spread, tokenizer_file
from .storage import text_volume
from .words import pieces, text_bytes

#: Writer settings: encodings by column, bytes of a row group, and rows of a page.
FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
}
#: Bytes of text per file.
FILE_BYTES = 64 << 20
#: Distinct words whose ids a worker remembers, at most.
REMEMBERED = 600_000
#: Bytes of text that are encoded together.
GROUP_BYTES = 2 << 20
#: A character that parts words for the library, if the tokenizer has one token for it.
_PART = "\x01"


class WordTokens:
    """Ids of whole texts from a tokenizer that never joins what white space separates.

    Each distinct word goes through the tokenizers library once and is
    remembered for later texts.
    """

    def __init__(self, content: str):
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {k: x.content.encode() for k, x in self.library.get_added_tokens_decoder().items()}
        parting = self.library.encode(_PART, add_special_tokens=False).ids
        self.parting = parting[0] if len(parting) == 1 else None
        vocabulary, suffix = self.library.get_vocab(), getattr(self.library.model, "end_of_word_suffix", None)
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[k for token, k in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        # A word that is looked up for the first time gets the next number.
        self.known: dict[bytes, int] = defaultdict(count().__next__)
        self.values, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _is_special(self, text: bytes) -> bool:
        return any(x in text for x in self.special.values())

    def _fresh_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in one array, and the number of ids of each word.

        Words of letters only, and those with one full stop or comma after the
        letters, are known to end at a certain token, so they go to the library
        with nothing but spaces between them.
        """
        groups: dict[str, list[int]] = {"": [], ".": [], ",": [], "other": []}
        for k, word in enumerate(b" ".join(words).decode().split(" ")):
            groups["" if word.isalpha() else word[-1] if word[-1] in ".," and word[:-1].isalpha() else "other"].append(k)
        values, sizes, order = [], [], []
        for mark, places in groups.items():
            for a in range(0, len(places), 100):
                some = places[a : a + 100]
                ids, n = self._ids([words[k] for k in some], mark)
                values.append(ids)
                sizes.append(n)
                order += some
        bounds, place = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), np.zeros(len(words), np.int64)
        place[order] = np.arange(len(words))
        return spread(np.concatenate(values), bounds, place), np.diff(bounds)[place]

    def _ids(self, words: list[bytes], mark: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that all end in ``mark``, or in a letter if it is empty.

        Other words go to the library with a control character between them
        that is a token of its own. Where the words hold that character or
        special tokens themselves, each goes alone.
        """
        if mark != "other":
            ids = np.array(self.library.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, np.int32)
            last = self.library.encode(mark, add_special_tokens=False).ids if mark else []
            ends = np.flatnonzero(ids == last[0] if len(last) == 1 else self.closing[ids])
            if len(ends) == len(words) and ends[-1] == len(ids) - 1:
                return ids, np.diff(ends, prepend=-1)
        text = f" {_PART} ".encode().join([*words, b""])
        if self.parting is not None and text.count(_PART.encode()) == len(words) and not self._is_special(text):
            ids = np.array(self.library.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, np.int32)
            ends = np.flatnonzero(ids == self.parting)
            if len(ends) == len(words):
                return ids[ids != self.parting], np.diff(ends, prepend=-1) - 1
        ids = [x.ids for x in self.library.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        return np.array([i for x in ids for i in x], np.int32), np.array([len(x) for x in ids], np.int64)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        # The library lower-cases texts itself; doing it here for A-Z only makes fewer words distinct. Special tokens are the exception.
        split = [(t if self._is_special(t.lower()) else t.lower()).split() for t in texts]
        before = len(self.known)
        rows = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in split]
        fresh = list(islice(reversed(self.known), len(self.known) - before))[::-1]
        if fresh:
            ids, sizes = self._fresh_ids(fresh)
            self.values = np.concatenate([self.values, ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        return [spread(self.values, self.bounds, x) for x in rows]


@lru_cache(maxsize=2)
def word_tokens(content: str) -> WordTokens:
    """One tokenizer per worker process and file."""
    return WordTokens(content)


def encoded_rows(coder, batch: pa.RecordBatch, end: int):
    """Batches of doc_id, n_tokens and tokens for the rows of (doc_id, text), about ``GROUP_BYTES`` of text at a time."""
    _, offsets = text_bytes(batch.column(1))
    for first, last in pieces(offsets, GROUP_BYTES):
        part = batch.slice(first, last - first)
        ids = [np.append(x, np.int32(end)) for x in coder.encode([x.as_py() or b"" for x in part.column(1).cast(pa.binary())])]
        sizes = np.array([len(x) for x in ids])
        tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(np.concatenate(ids)))
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), tokens], ["doc_id", "n_tokens", "tokens"])


def write_tokens(docs: DataFrame, path: str, content: str, end: int) -> None:
    """Tokenize ``docs`` and write doc_id, n_tokens and tokens to new files at ``path``.

    ``content`` is the text of a tokenizer's JSON file. Each document ends with
    the id ``end``; a null or empty text has only that. Rows without a doc_id
    come first, rows that share one follow each other.
    """
    files = text_volume(docs) // FILE_BYTES + 1

    def encode(batches):
        coder = word_tokens(content)
        for batch in batches:
            yield from encoded_rows(coder, batch, end)

    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, tokens array<int>").write.options(**FORMAT).mode("errorifexists").parquet(path)


def read_tokens(spark: SparkSession, path: str, columns: list[str] | None = None, first: int | None = None, last: int | None = None) -> DataFrame:
    """Documents from token files; only the columns and doc_ids asked for are read."""
    rows = spark.read.parquet(path)
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.where(F.col("doc_id") <= last)
    return rows.select(*(columns or rows.columns))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start in the whole sequence, with a checksum of them: doc_id, start, n_tokens, ids_crc32."""

    def check(batches):
        for batch in batches:
            sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in batch.column(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())], ["file", "row", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    own = files.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "doc_id", "n_tokens")
    checked = files.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "doc_id", "n_tokens", "tokens").mapInArrow(
        check, f"file string, row bigint, doc_id {files.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids_crc32 bigint"
    )
    # Spark pads part numbers to five digits only, so names alone do not sort by them.
    before = Window.orderBy(F.regexp_extract("file", r"^part-(\d+)", 1).cast("bigint"), "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = own.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        checked.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(bases, "file")
        .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and return the index of the files as read back."""
    path = f"{ensure_checkpoint_dir(spark)}/tokens/{uuid.uuid4().hex}"
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end=2)
    return token_index(spark, path)
