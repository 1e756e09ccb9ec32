"""Cell-level lineage events.

Events are generated from the boolean flags of the cleaned frame with
``inline(array_compact(array(when(flag, event) ...)))``: one pass, no
shuffle. Counts per event type are computed from the same flags with one
aggregate, so scores and summaries never have to materialize the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import METRIC_COLUMNS
from ..functions import short_number, strip_text
from ..sources.tables import SourceSpec

EVENT_SCHEMA = (
    "source_dataset string, source_column string, row_index bigint, original_value string, "
    "transformed_value string, transformation_type string, reason string"
)


def _event(column: str, original: Column, transformed: Column, kind: str, reason: str) -> Column:
    return F.struct(
        F.col("source").alias("source_dataset"),
        F.lit(column).alias("source_column"),
        F.col("row_index").alias("row_index"),
        original.cast("string").alias("original_value"),
        transformed.cast("string").alias("transformed_value"),
        F.lit(kind).alias("transformation_type"),
        F.lit(reason).alias("reason"),
    )


def renamed_columns(spec: SourceSpec) -> list[tuple[str, str]]:
    """(raw header, canonical name) pairs whose names differ, even only by case."""
    pairs = []
    if spec.key and spec.key != "country_name":
        pairs.append((spec.key, "country_name"))
    for role, raw in spec.roles.items():
        if raw != role:
            pairs.append((raw, role))
    return pairs


def _numeric_cleaned(m: str) -> Column:
    text = F.col(f"{m}_raw")
    kept = F.col(m).isNotNull() & ~F.col(f"{m}_imputed")
    size = F.abs(F.col(m))
    # Beyond these sizes the short form has an exponent, which no plain text has.
    wide = (size >= 1e6) | ((size > 0) & (size < 1e-4))
    return text.isNotNull() & kept & (wide | (strip_text(text) != short_number(F.col(m))))


def _conditions(spec: SourceSpec) -> list[tuple[str, Column, Column]]:
    """(event type, condition, event struct) for every row-level event of a cleaned source."""
    out = []
    for raw, role in renamed_columns(spec):
        cell = F.col("raw_key") if role == "country_name" else F.col(f"{role}_cell")
        out.append(("SCHEMA_MAPPING", F.lit(True), _event(raw, cell, cell, "SCHEMA_MAPPING", f"renamed {raw} to {role}")))
    if spec.key:
        out.append(
            (
                "COUNTRY_NORMALIZATION",
                F.col("changed"),
                _event(spec.key, F.col("raw_key"), F.col("country_name"), "COUNTRY_NORMALIZATION", "label resolved to canonical entity"),
            )
        )
    for m in METRIC_COLUMNS:
        if m not in spec.roles:
            continue
        out.append(
            (
                "CONVERSION_ERROR",
                F.col(f"{m}_conversion_error"),
                _event(m, F.col(f"{m}_raw"), F.lit(None), "CONVERSION_ERROR", "no number found in text"),
            )
        )
        out.append(
            (
                "RANGE_VIOLATION",
                F.col(f"{m}_range_violation"),
                _event(m, F.col(f"{m}_number"), F.lit(None), "RANGE_VIOLATION", "value outside valid range"),
            )
        )
        out.append(
            (
                "NUMERIC_CLEANING",
                _numeric_cleaned(m),
                _event(m, F.col(f"{m}_raw"), short_number(F.col(m)), "NUMERIC_CLEANING", "number extracted from text"),
            )
        )
    if "year" in spec.roles:
        out.append(
            (
                "DATE_NORMALIZATION",
                F.col("year_normalized"),
                _event("year", F.col("year_raw"), F.col("year"), "DATE_NORMALIZATION", "date text reduced to a year"),
            )
        )
        out.append(("MISSING_VALUE", F.col("year_imputed"), _event("year", F.lit(None), F.col("year"), "MISSING_VALUE", "default year imputed")))
    for m in METRIC_COLUMNS:
        if m in spec.roles:
            out.append(("MISSING_VALUE", F.col(f"{m}_imputed"), _event(m, F.lit(None), F.col(m), "MISSING_VALUE", "missing value imputed")))
    return out


def row_events(spec: SourceSpec, cleaned: DataFrame, types: tuple[str, ...] | None = None) -> DataFrame:
    """Row-level events of one cleaned source (all rows, before dedup), optionally only of ``types``.

    Only the requested event types are generated, so a caller that does not
    need the rows-times-columns schema-mapping events never produces them.
    """
    conds = [c for c in _conditions(spec) if types is None or c[0] in types]
    if not conds:
        return cleaned.sparkSession.createDataFrame([], EVENT_SCHEMA)
    events = F.array_compact(F.array(*[F.when(c, e) for _, c, e in conds]))
    return cleaned.select(F.inline(events))


def duplicate_events(source: str, removed: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Events for exact copies removed and for duplicate conflicts within a source."""
    copies = removed.select(
        F.lit(source).alias("source_dataset"),
        F.lit("*").alias("source_column"),
        "row_index",
        F.lit("duplicate row").alias("original_value"),
        F.col("kept_row_index").cast("string").alias("transformed_value"),
        F.lit("DUPLICATE_RESOLUTION").alias("transformation_type"),
        F.lit("exact duplicate row removed").alias("reason"),
    )
    conf = conflicts.select(
        F.lit(source).alias("source_dataset"),
        F.col("field").alias("source_column"),
        F.col("first_row").alias("row_index"),
        F.concat("value_count", F.lit(" values")).alias("original_value"),
        F.col("selected_value").cast("string").alias("transformed_value"),
        F.lit("DUPLICATE_RESOLUTION").alias("transformation_type"),
        F.lit("repeated key with differing values").alias("reason"),
    )
    return copies.unionByName(conf)


def row_event_counts(spec: SourceSpec, cleaned: DataFrame) -> DataFrame:
    """Counts per event type of ``row_events`` from one aggregate over the flags."""
    conds = _conditions(spec)
    by_type: dict[str, list[Column]] = {}
    for kind, cond, _ in conds:
        by_type.setdefault(kind, []).append(F.count_if(cond))
    if not by_type:
        return cleaned.sparkSession.createDataFrame([], "transformation_type string, events bigint")
    aggs = [reduce(lambda a, b: a + b, v).alias(k) for k, v in by_type.items()]
    counted = cleaned.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(k).alias("transformation_type"), F.col(k).cast("bigint").alias("events")) for k in by_type])
    return counted.select(F.inline(stack))
