"""Dense 1-based positions in a global order without a single-partition window.

The frame is range-sorted and tagged with ``monotonically_increasing_id``
(partition index in the high bits, row within the partition in the low bits),
then checkpointed so the ids are fixed. Per-partition row counts (one row per
partition, a size known in advance) give each partition's offset, which is
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_LOW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a leading bigint column ``name`` numbering rows from 1."""
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    positioned = tagged.join(F.broadcast(offsets), part == F.col("_part"), "left")
    out = positioned.select(
        (F.col("_offset") + local + 1).cast("bigint").alias(name), *[c for c in df.columns]
    )
    return out.orderBy(name)
