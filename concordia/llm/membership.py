"""Blocked Bloom filters built and probed with DataFrame expressions.

A key belongs to one 64-bit block and sets four of its bits, so a probe reads
one word. The number of blocks is fixed by the caller, which bounds what the
executors hold however many keys there are; a fuller filter lets more keys
pass, never fewer. Exact joins have to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hash(keys: list[Column]) -> Column:
    return F.xxhash64(*keys)


def _bits(hashed: str) -> Column:
    return F.expr(" | ".join(f"shiftleft(1L, cast(shiftright({hashed}, {6 * k}) & 63 as int))" for k in range(4)))


def bloom_blocks(keys: DataFrame, columns: list[str], blocks: int) -> Column:
    """The filter over the distinct keys of ``keys`` as an array of ``blocks`` words, computed once per query."""
    words = (
        keys.select(_hash([F.col(c) for c in columns]).alias("_h"))
        .select(F.expr(f"pmod(shiftright(_h, 24), {blocks}L)").alias("_block"), _bits("_h").alias("_bits"))
        .groupBy("_block").agg(F.bit_or("_bits").alias("_bits"))
    )
    every = keys.sparkSession.range(blocks).withColumnRenamed("id", "_block").join(words, "_block", "left")
    row = every.agg(F.sort_array(F.collect_list(F.struct("_block", F.coalesce("_bits", F.lit(0)).alias("_bits")))).alias("_words"))
    return row.select(F.col("_words._bits")).scalar()


def may_contain(words: Column, keys: list[Column], blocks: int) -> Column:
    """Whether the filter may hold the key; true for every key that it holds."""
    hashed = _hash(keys)
    bits = None
    for k in range(4):
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(hashed, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
        bits = bit if bits is None else bits.bitwiseOR(bit)
    word = F.get(words, F.call_function("pmod", F.shiftright(hashed, 24), F.lit(blocks).cast("bigint")).cast("int"))
    return word.bitwiseAND(bits) == bits
