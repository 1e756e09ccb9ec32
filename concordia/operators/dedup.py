"""Duplicate handling: exact-row dedup, reduction to one row per key, duplicate conflicts.

All reductions are aggregations with partial (map-side) combining, so a key
or a group of copies that holds a large share of the rows collapses to one
row per partition before the shuffle. "First" always means smallest order
column; ``min_by`` over fixed-width values keeps the plan on hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CANONICAL_COLUMNS, VALUE_COLUMNS


def dedup_columns(cleaned: DataFrame, extras: list[str]) -> list[str]:
    """Columns that decide whether two cleaned rows are exact copies."""
    return [*CANONICAL_COLUMNS, *extras]


def exact_survivors(cleaned: DataFrame, compare: list[str], group: list[str] = (), order: str = "row_index") -> DataFrame:
    """One row per group of equal rows (NULL equals NULL): the compared columns,
    the smallest ``order`` and the number of copies."""
    return cleaned.groupBy(*group, *compare).agg(
        F.min(order).alias(order), F.count(F.lit(1)).alias("copies"), F.first("entity").alias("entity")
    )


HOT_GROUP_SHARE = 10_000


def exact_duplicates(cleaned: DataFrame, compare: list[str], order: str = "row_index") -> DataFrame:
    """Every row that repeats an earlier row exactly, with the row it repeats.

    Rows are told apart by a 128-bit digest of the compared columns, so the long
    texts among them are never shuffled. Groups with copies are found by
    aggregation (map-side combined) and matched back to their members. A group
    is split into as many parts as it holds ten-thousandths of all rows, so no
    join task receives a whole large group; there are fewer than
    ``HOT_GROUP_SHARE`` groups with several parts, which bounds their broadcast.
    """
    cells = [x for c in compare for x in (F.col(c).isNull(), F.col(c))]
    hashed = cleaned.select(order, *[F.xxhash64(F.lit(seed), *cells).alias(f"_h{seed}") for seed in (0, 1)])
    groups = hashed.groupBy("_h0", "_h1").agg(F.min(order).alias("kept_row_index"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    total = hashed.agg(F.count(F.lit(1)).alias("_total"))
    targets = groups.crossJoin(total).withColumn("_parts", F.ceil(F.col("_n") * HOT_GROUP_SHARE / F.col("_total")).cast("int"))
    hot = targets.filter(F.col("_parts") > 1).select("_h0", "_h1", "_parts")
    members = hashed.join(F.broadcast(hot), ["_h0", "_h1"], "left").withColumn("_part", F.pmod(F.col(order), F.coalesce("_parts", F.lit(1))).cast("int"))
    targets = targets.select("_h0", "_h1", "kept_row_index", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    return members.join(targets, ["_h0", "_h1", "_part"]).filter(F.col(order) != F.col("kept_row_index")).select(order, "kept_row_index")


def reduce_by_key(
    rows: DataFrame,
    keys: list[str] = ("country_name",),
    group: list[str] = (),
    order: str = "row_index",
    policy: str = "keep_first_non_null",
    values: list[str] = VALUE_COLUMNS,
) -> DataFrame:
    """One row per key.

    ``keep_first_non_null`` takes, per column separately, the non-NULL value
    of the row with the smallest ``order`` holding one; ``keep_first_row`` takes
    the whole row with the smallest ``order``, NULLs included. The entity id
    (which determines the ISO codes) is reduced the same way. Adds ``rows``
    (input rows per key) and ``first_row`` (smallest order).
    """
    def pick(c):
        if policy == "keep_first_row":
            return F.min_by(c, order)
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col(order)))

    aggs = [pick(c).alias(c) for c in ["entity", *values]]
    aggs += [F.count(F.lit(1)).alias("rows"), F.min(order).alias("first_row")]
    return rows.groupBy(*group, *keys).agg(*aggs)


def attach_codes(reduced: DataFrame, aliases: DataFrame, small: bool | None = None) -> DataFrame:
    """Add ``iso_alpha2`` and ``iso_alpha3`` of each row's entity.

    The entity table is broadcast when its row count is within the checked
    bound; ``small`` passes an already made check.
    """
    codes = aliases.select(
        F.col("position").alias("entity"),
        F.when(F.upper("iso_alpha2") != "", F.upper("iso_alpha2")).alias("iso_alpha2"),
        F.when(F.upper("iso_alpha3") != "", F.upper("iso_alpha3")).alias("iso_alpha3"),
    )
    from .entities import MAX_BROADCAST_LABELS

    if small is None:
        small = codes.limit(MAX_BROADCAST_LABELS + 1).count() <= MAX_BROADCAST_LABELS
    if small:
        codes = F.broadcast(codes)
    return reduced.join(codes, "entity", "left")


def duplicate_value_firsts(rows: DataFrame, keys=("country_name",), group=(), order="row_index", fields=VALUE_COLUMNS) -> DataFrame:
    """Long form of distinct non-NULL values per key and field with the row where each first appears.

    Output: ``group..., keys..., field, value (double), first_row``. This is the
    scalable form of the duplicate-conflict lists.
    """
    stacked = rows.select(
        *group,
        *keys,
        order,
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in fields])),
    ).filter(F.col("value").isNotNull())
    return stacked.groupBy(*group, *keys, "field", "value").agg(F.min(order).alias("first_row"))


def duplicate_conflicts(
    rows: DataFrame,
    keys=("country_name",),
    group=(),
    order="row_index",
    fields=VALUE_COLUMNS,
    policy="keep_first_non_null",
    max_values: int | None = None,
) -> DataFrame:
    """Keys and fields where repeated rows of one source carry two or more distinct values.

    ``values`` lists the distinct values by first appearance, ``value_count``
    the number of distinct values and ``selected_value`` the first. Composite
    key names and values are joined with ``+``. ``max_values`` keeps only the
    first values of each list for display; ``value_count`` stays the full count.
    """
    firsts = duplicate_value_firsts(rows, keys, group, order, fields)
    agg = firsts.groupBy(*group, *keys, "field").agg(
        F.array_sort(F.collect_list(F.struct("first_row", "value"))).alias("_v"),
        F.count(F.lit(1)).alias("value_count"),
    )
    key_value = F.col(keys[0]) if len(keys) == 1 else F.concat_ws("+", *[F.col(k).cast("string") for k in keys])
    return agg.filter(F.col("value_count") > 1).select(
        *group,
        F.lit("+".join(keys)).alias("key_field"),
        key_value.alias("key_value"),
        "field",
        F.transform(F.col("_v") if max_values is None else F.slice("_v", 1, max_values), lambda x: x["value"]).alias("values"),
        F.col("value_count").cast("int").alias("value_count"),
        F.col("_v")[0]["value"].alias("selected_value"),
        F.lit(policy).alias("policy"),
        F.col("_v")[0]["first_row"].alias("first_row"),
    )


def duplicate_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repeated composite keys (NULL is one value): groups, rows in them, surplus rows."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return counts.agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(
        "duplicate_groups",
        "duplicate_rows",
        (F.col("duplicate_rows") - F.col("duplicate_groups")).alias("surplus_rows"),
    )


def reduction_stats(reduced: DataFrame, group: list[str] = ()) -> DataFrame:
    """From a ``reduce_by_key`` result: keys that had several rows and rows merged away."""
    return reduced.groupBy(*group).agg(
        F.count_if(F.col("rows") > 1).alias("groups_found"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("rows_removed"),
    )
