"""Header matching: which raw column supplies each canonical role.

Matching works on the header array of each file with higher-order functions,
so it is an expression per file rather than a join of headers with candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import KEY_NUMBER_PATTERN, ROLE_CANDIDATES, ROLE_ORDER


def _first_position(headers: Column, predicate) -> Column:
    """1-based position of the leftmost header satisfying ``predicate``, NULL if none."""
    pos = F.array_position(F.transform(headers, predicate), F.lit(True)).cast("int")
    return F.when(pos > 0, pos)


def role_position(headers: Column, role: str, candidates=None) -> Column:
    """1-based position of the header that supplies ``role``, NULL when none does.

    Pass 1: the first candidate, then the leftmost header, whose trimmed
    lower-case form equals the candidate's. Pass 2: the first candidate, then
    the leftmost header, whose lower-case form with underscores read as
    spaces contains the candidate read the same way.
    """
    cands = candidates if candidates is not None else ROLE_CANDIDATES[role]
    def equals(c):
        return lambda h: F.lower(F.trim(h)) == F.lit(c.strip().lower())

    def contains(c):
        return lambda h: F.replace(F.lower(h), F.lit("_"), F.lit(" ")).contains(c.lower().replace("_", " "))

    exact = [_first_position(headers, equals(c)) for c in cands]
    loose = [_first_position(headers, contains(c)) for c in cands]
    return F.coalesce(*exact, *loose)


def map_roles(files: DataFrame, headers: str = "column_names") -> DataFrame:
    """One row per file and role: ``file_id, role, column_name, column_pos`` (0-based; NULL when absent)."""
    entries = []
    for role in ROLE_ORDER:
        pos = role_position(F.col(headers), role)
        entries.append(
            F.struct(
                F.lit(role).alias("role"),
                F.element_at(F.col(headers), pos).alias("column_name"),
                (pos - 1).cast("int").alias("column_pos"),
            )
        )
    return files.select("file_id", F.inline(F.array(*entries)))


def infer_key_column(cells: DataFrame, files: DataFrame, min_distinct_share: float = 0.8) -> DataFrame:
    """For each file in ``files`` (``file_id, row_count``), the column most likely holding labels.

    A column qualifies when some non-NULL cell is not a plain number or its
    distinct non-NULL values reach ``min_distinct_share`` of the file's rows.
    The qualifying column with the most distinct values wins, ties to the
    leftmost. Output: ``file_id, key_column, column_pos, distinct_values``.
    """
    wanted = cells.join(files.select("file_id"), "file_id", "left_semi")
    per_column = wanted.groupBy("file_id", "column_pos", "column_name").agg(
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.col("value").isNotNull() & ~F.col("value").rlike(KEY_NUMBER_PATTERN)).alias("texty"),
    )
    scored = per_column.join(files.select("file_id", "row_count"), "file_id")
    qualifying = scored.filter(
        F.coalesce(F.col("texty"), F.lit(False)) | (F.col("distinct_values") >= F.lit(min_distinct_share) * F.col("row_count"))
    )
    best = qualifying.groupBy("file_id").agg(
        F.max_by(
            F.struct("column_name", "column_pos", "distinct_values"),
            F.struct(F.col("distinct_values"), -F.col("column_pos")),
        ).alias("b")
    )
    return files.select("file_id").join(best, "file_id", "left").select(
        "file_id",
        F.col("b.column_name").alias("key_column"),
        F.col("b.column_pos").cast("int").alias("column_pos"),
        F.col("b.distinct_values").cast("bigint").alias("distinct_values"),
    )
