"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _starred(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node it sees; hot nodes are only aggregated and joined."""
    near = links.select("a", "b")
    if larger:
        near = near.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        out = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = near.groupBy("a").agg(F.min("b").alias("m"))
        out = near.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, as (node, component).

    ``links`` has the columns a and b; a node without links to others has no
    row. The links are contracted until each component is a star around its
    least node, which takes about as many rounds as the logarithm of the
    longest path; every round is stored, so a lost executor costs one round.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if now == state or now["n"] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state, current = now, stored(_starred(_starred(current, True), False))
