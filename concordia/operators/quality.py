"""Profiles of raw sources and 0-100 quality scores.

Each source is profiled with a handful of aggregations: one pass for missing,
non-numeric and resolution counts, one group-by on the raw key for repeated
keys, and one stacked pass for per-column statistics. Scores are computed
from those counts as Spark expressions, never from collected lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEDUCTIONS, NULL_TOKENS, SCORE_WEIGHTS
from ..functions import is_plain_number, nan_to_null, plain_number_value, round2
from ..sources.tables import SourceSpec
from .entities import resolve_column


def is_missing(df: DataFrame, column: str, tokens=NULL_TOKENS) -> Column:
    """A cell is missing when NULL, NaN, or a text exactly equal to a null token."""
    dt = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dt, T.StringType):
        return c.isNull() | c.isin(list(tokens))
    return c.isNull()


def _numeric_value(df: DataFrame, column: str, tokens=NULL_TOKENS) -> Column:
    dt = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dt, T.NumericType):
        return nan_to_null(c.cast("double"))
    if isinstance(dt, T.StringType):
        return F.when(~is_missing(df, column, tokens), plain_number_value(c))
    return F.lit(None).cast("double")


def _distinct_value(df: DataFrame, column: str) -> Column:
    """Text form used to count distinct values; floats add 0.0 so that -0.0 and 0.0 are one value."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0.0)
    return c.cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack_columns(spec: SourceSpec, raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """One row per raw cell: ``source_dataset, column_name, column_pos, data_type, missing, value, number``."""
    cells = []
    for pos, c in enumerate(spec.raw_columns(raw)):
        cells.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(pos).alias("column_pos"),
                F.lit(raw.schema[c].dataType.simpleString()).alias("data_type"),
                is_missing(raw, c, tokens).alias("missing"),
                _distinct_value(raw, c).alias("value"),
                _numeric_value(raw, c, tokens).alias("number"),
            )
        )
    return raw.select(F.lit(spec.name).alias("source_dataset"), F.inline(F.array(*cells)))


def profile_columns_by_key(spec: SourceSpec, raw: DataFrame, dictionary: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Missing cells and distinct values of every raw column of one source, per resolved country.

    Equal cells of a country are counted before they are shuffled by country,
    so one that holds much of the source is not gathered row by row.
    """
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.when(~is_missing(raw, c, tokens), _distinct_value(raw, c)).alias("value"))
        for c in spec.raw_columns(raw)
    ]
    named = resolve_column(raw, spec.key, dictionary).select("country_name", F.inline(F.array(*cells)))
    found = named.groupBy("country_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
    return found.groupBy("country_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        missing.alias("missing_count"),
        (missing / F.sum("n")).alias("missing_share"),
        F.count(F.lit(1)).alias("unique_count"),
    ).select(F.lit(spec.name).alias("source_dataset"), "*")


def profile_columns(sources: list[tuple[SourceSpec, DataFrame]], approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per source and raw column: type, missing and distinct counts, numeric min, max and mean.

    ``unique_count`` counts distinct non-missing values plus one when any cell
    is missing. With ``approximate`` the distinct count comes from a
    HyperLogLog sketch in the same pass, avoiding the distinct shuffle.
    """
    stacked = _union([_stack_columns(spec, raw) for spec, raw in sources])
    keys = ["source_dataset", "column_name", "column_pos", "data_type"]
    stats = stacked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("missing").alias("missing_count"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
        F.avg("number").alias("mean"),
        *([F.approx_count_distinct(F.when(~F.col("missing"), F.col("value")), rsd).alias("distinct")] if approximate else []),
    )
    if not approximate:
        distinct = (
            stacked.filter(~F.col("missing"))
            .groupBy("source_dataset", "column_name", "value")
            .agg(F.lit(1).alias("_one"))
            .groupBy("source_dataset", "column_name")
            .agg(F.count(F.lit(1)).alias("distinct"))
        )
        stats = stats.join(distinct, ["source_dataset", "column_name"], "left")
    return stats.select(
        "source_dataset",
        "column_name",
        "data_type",
        (F.col("rows") - F.col("missing_count")).alias("non_null_count"),
        F.col("missing_count").cast("bigint").alias("missing_count"),
        round2(F.try_divide(F.col("missing_count") * 100.0, F.col("rows"))).alias("missing_percentage"),
        (F.coalesce(F.col("distinct"), F.lit(0)) + F.when(F.col("missing_count") > 0, 1).otherwise(0))
        .cast("bigint")
        .alias("unique_count"),
        "min",
        "max",
        "mean",
        "column_pos",
    )


def source_counts(spec: SourceSpec, raw: DataFrame, dictionary: DataFrame | None, tokens=NULL_TOKENS) -> DataFrame:
    """One row of raw counts for a source: rows, columns, missing cells, non-numeric cells,
    non-missing labels and resolved labels (0 without a ``dictionary``)."""
    cols = spec.raw_columns(raw)
    missing = reduce(lambda a, b: a + b, [is_missing(raw, c, tokens).cast("int") for c in cols], F.lit(0))
    nn_terms = []
    for c in cols:
        dt = raw.schema[c].dataType
        if isinstance(dt, T.StringType):
            nn_terms.append((~is_missing(raw, c, tokens) & ~is_plain_number(F.col(c))).cast("int"))
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            nn_terms.append(F.col(c).isNotNull().cast("int"))
    non_numeric = reduce(lambda a, b: a + b, nn_terms, F.lit(0))
    base = raw.select(
        missing.alias("_missing"),
        non_numeric.alias("_non_numeric"),
        (~is_missing(raw, spec.key, tokens)).alias("_labelled") if spec.key else F.lit(False).alias("_labelled"),
        (F.col(spec.key).cast("string") if spec.key else F.lit(None).cast("string")).alias("_raw_key"),
    )
    if spec.key and dictionary is not None:
        base = resolve_column(base, "_raw_key", dictionary, tokens)
    else:
        base = base.withColumn("resolved", F.lit(False))
    return base.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum("_non_numeric"), F.lit(0)).cast("bigint").alias("non_numeric"),
        F.count_if("_labelled").alias("labels"),
        F.count_if(F.col("_labelled") & F.col("resolved")).alias("resolved"),
    ).select(
        F.lit(spec.name).alias("source_dataset"),
        F.lit(spec.priority).alias("priority"),
        "rows",
        F.lit(len(cols)).alias("columns"),
        "missing",
        "non_numeric",
        "labels",
        "resolved",
    )


def raw_duplicate_rows(spec: SourceSpec, raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Rows whose exact raw key text repeats (all missing cells are one value), per source."""
    if not spec.key:
        return raw.sparkSession.createDataFrame([(spec.name, 0)], "source_dataset string, dup_rows bigint")
    key = F.when(~is_missing(raw, spec.key, tokens), F.col(spec.key).cast("string"))
    counts = raw.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("dup_rows")).select(
        F.lit(spec.name).alias("source_dataset"), "dup_rows"
    )


def deductions(ratios: dict[str, Column], rounded: bool = True) -> dict[str, Column]:
    """Weighted deductions from ratios (each capped at 1); absent ratios give 0."""
    out = {}
    for name in DEDUCTIONS:
        r = ratios.get(name)
        d = F.lit(0.0) if r is None else F.least(F.coalesce(r, F.lit(0.0)), F.lit(1.0)) * F.lit(SCORE_WEIGHTS[name])
        out[name] = round2(d) if rounded else d
    return out


def score_from(ded: dict[str, Column], rounded: bool = True) -> Column:
    total = reduce(lambda a, b: a + b, ded.values())
    s = F.greatest(F.lit(0.0), F.lit(100.0) - total)
    return round2(s) if rounded else s


def profile_dataset(sources: list[tuple[SourceSpec, DataFrame]], dictionary: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """One raw profile row per source: shape, repeated-key rows, score, deductions and issues.

    Also carries the unrounded score and deductions (``_u_*``) and the raw
    counts, which the weighted before-score and the run summary use.
    """
    frames = []
    for spec, raw in sources:
        counts = source_counts(spec, raw, dictionary, tokens).join(raw_duplicate_rows(spec, raw, tokens), "source_dataset")
        frames.append(counts)
    counts = _union(frames)
    rows = F.col("rows")
    ratios = {
        "missing": F.coalesce(F.try_divide(F.col("missing"), rows * F.col("columns")), F.lit(0.0)),
        "duplicates": F.coalesce(F.try_divide(F.col("dup_rows"), rows), F.lit(0.0)),
        "unresolved_country": F.lit(1.0) - F.coalesce(F.try_divide(F.col("resolved"), F.col("labels")), F.lit(0.0)),
        "conversion": F.coalesce(F.try_divide(F.col("non_numeric"), rows), F.lit(0.0)),
    }
    ded = deductions(ratios)
    raw_ded = deductions(ratios, rounded=False)
    empty = rows == 0
    issues = F.array_compact(
        F.array(
            F.when(F.col("dup_rows") > 0, F.lit("duplicate_keys")),
            F.when(F.col("labels") - F.col("resolved") > 0, F.lit("unresolved_labels")),
            F.when(F.col("non_numeric") > 0, F.lit("non_numeric_strings")),
            F.when(F.col("missing") > 0, F.lit("missing_cells")),
        )
    )
    return counts.select(
        "source_dataset",
        "priority",
        F.col("rows").alias("row_count"),
        F.col("columns").cast("int").alias("column_count"),
        F.col("dup_rows").alias("duplicate_rows"),
        F.when(empty, F.lit(0.0)).otherwise(score_from(ded)).alias("score"),
        *[ded[k].alias(k) for k in ("missing", "duplicates", "unresolved_country", "conversion")],
        issues.alias("issues"),
        F.when(empty, F.lit(0.0)).otherwise(score_from(raw_ded, rounded=False)).alias("_u_score"),
        *[raw_ded[k].alias(f"_u_{k}") for k in ("missing", "duplicates", "unresolved_country", "conversion")],
        "rows",
        F.col("missing").alias("missing_cells"),
        "non_numeric",
        "labels",
        "resolved",
    )


def weighted_quality(profiles: DataFrame) -> DataFrame:
    """Before-score: per-source scores and deductions averaged with weight max(1, rows), rounded once."""
    w = F.greatest(F.col("row_count"), F.lit(1))
    names = ("score", "missing", "duplicates", "unresolved_country", "conversion")
    return profiles.agg(
        *[round2(F.sum(F.col(f"_u_{n}") * w) / F.sum(w)).alias(n) for n in names],
        F.array_sort(F.collect_list(F.struct("priority", "source_dataset", "score"))).alias("_s"),
    ).select(
        *names,
        F.transform("_s", lambda s: s["source_dataset"]).alias("sources"),
        F.transform("_s", lambda s: s["score"]).alias("source_scores"),
    )


def score_table(table: DataFrame, event_counts: DataFrame, columns=None) -> DataFrame:
    """After-score of ``table`` (one row).

    ``event_counts`` is a one-row frame with ``conversion_errors`` and
    ``range_violations`` counted over the inputs before dedup. missing = NULL
    cells over rows times columns; conversion and range = events over rows.
    Duplicates, unresolved and schema deductions are 0. An empty table scores 0.
    """
    cols = list(columns or table.columns)
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in cols])
    shape = table.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells"))
    joined = shape.crossJoin(event_counts)
    n = F.col("n")
    ratios = {
        "missing": F.try_divide(F.col("null_cells"), n * len(cols)),
        "conversion": F.try_divide(F.col("conversion_errors"), n),
        "range": F.try_divide(F.col("range_violations"), n),
    }
    ded = deductions(ratios)
    empty = n == 0
    return joined.select(
        F.when(empty, F.lit(0.0)).otherwise(score_from(ded)).alias("score"),
        *[F.when(empty, F.lit(0.0)).otherwise(ded[k]).alias(k) for k in DEDUCTIONS],
        F.col("n").alias("rows"),
        F.col("null_cells").alias("null_cells"),
    )
