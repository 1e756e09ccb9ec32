"""Combining reduced sources by priority.

Reduced sources are stacked into one frame with a ``priority`` column (one row
per source and key) instead of being joined pairwise: a single aggregation by
key then gives the full-outer merge, the priority coalesce and the provenance
of every value, for any number of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import VALUE_COLUMNS


def _name_of(priority: Column, names: dict[int, str]) -> Column:
    mapping = F.create_map(*[x for p, n in sorted(names.items()) for x in (F.lit(p), F.lit(n))])
    return F.element_at(mapping, priority)


def merge_presence(reduced: DataFrame, names: dict[int, str], keys=("country_name",), group=()) -> DataFrame:
    """One row per key with a boolean per source telling whether it holds the key, and each source's gdp."""
    aggs = []
    for p, n in sorted(names.items()):
        aggs.append(F.max(F.col("priority") == p).alias(f"in_{n}"))
    for p, n in sorted(names.items()):
        aggs.append(F.max(F.when(F.col("priority") == p, F.col("gdp"))).alias(f"{n}_gdp"))
    return reduced.groupBy(*group, *keys).agg(*aggs)


def coalesce_by_priority(
    reduced: DataFrame,
    names: dict[int, str] | None = None,
    keys=("country_name",),
    group=(),
    values=VALUE_COLUMNS,
) -> DataFrame:
    """Per key and column, the non-NULL value of the highest-priority source holding one.

    Also reduces ``entity`` the same way and, when ``names`` is given, adds
    ``<column>_source`` naming the source each value came from.
    """
    aggs = []
    for c in ["entity", *values]:
        first_priority = F.min(F.when(F.col(c).isNotNull(), F.col("priority")))
        aggs.append(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("priority"))).alias(c))
        if names is not None and c != "entity":
            aggs.append(first_priority.alias(f"_{c}_p"))
    out = reduced.groupBy(*group, *keys).agg(*aggs)
    if names is not None:
        for c in values:
            out = out.withColumn(f"{c}_source", _name_of(F.col(f"_{c}_p"), names)).drop(f"_{c}_p")
    return out


def cross_source_conflicts(
    reduced: DataFrame,
    names: dict[int, str],
    keys=("country_name",),
    group=(),
    values=VALUE_COLUMNS,
    policy="merge_source_priority",
) -> DataFrame:
    """Every key and field where a later source disagrees with the value chosen from earlier sources.

    The window runs over the reduced sources of one key, so each window
    partition holds at most one row per source.
    """
    stacked = reduced.select(
        *group,
        *keys,
        "priority",
        F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in values])),
    )
    wf = Window.partitionBy(*group, *keys, "field").orderBy("priority").rowsBetween(Window.unboundedPreceding, -1)
    chosen = stacked.withColumn("selected_value", F.first("value", ignorenulls=True).over(wf))
    return chosen.filter(
        F.col("value").isNotNull() & F.col("selected_value").isNotNull() & (F.col("value") != F.col("selected_value"))
    ).select(
        *group,
        *keys,
        "field",
        _name_of(F.col("priority"), names).alias("source"),
        "selected_value",
        F.col("value").alias("other_value"),
        F.lit(policy).alias("policy"),
    )
