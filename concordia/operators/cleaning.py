"""Row-level cleaning of one raw source into canonical columns.

``clean_rows`` is a single projection over the source (plus the broadcast label
lookup): it keeps the raw text, the parsed number and the final value of every
role side by side with boolean flags, so the cleaned data, the rejected-cell
list and the lineage log are all selections from the same frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_SETTINGS, METRIC_COLUMNS, Settings
from ..functions import extract_number, nan_to_null, null_tokens_to_null, within
from ..functions.years import with_year
from ..sources.tables import SourceSpec
from .entities import resolve_column


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


def clean_rows(
    spec: SourceSpec,
    raw: DataFrame,
    dictionary: DataFrame | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean every row of one source, keeping all rows (no dedup).

    Output columns: ``source, priority, row_index, raw_key``, the seven
    canonical columns, ``entity, resolved, changed``; per metric ``m``:
    ``m_cell`` (raw cell as text), ``m_raw`` (text cells only), ``m_number``
    (parsed, before the range check), ``m_conversion_error``,
    ``m_range_violation``, ``m_imputed``; ``year_cell, year_raw,
    year_normalized, year_imputed``; then the source's extra columns.

    The work runs in stacked projections (cell text, parsed value, flags) so
    each regular expression is evaluated once per cell. Without a
    ``dictionary`` the labels are not resolved and the country columns are NULL.
    """
    tokens = settings.null_tokens
    extras = spec.extras(raw)
    roles = {m: spec.roles.get(m) for m in (*METRIC_COLUMNS, "year")}
    base = raw.select(
        F.lit(spec.name).alias("source"),
        F.lit(spec.priority).alias("priority"),
        F.col(spec.order).cast("bigint").alias("row_index"),
        (F.col(spec.key).cast("string") if spec.key else F.lit(None).cast("string")).alias("raw_key"),
        *[F.col(c) for c in dict.fromkeys(v for v in roles.values() if v)],
        *[F.col(c) for c in extras],
    )
    if spec.key and dictionary is not None:
        resolved = resolve_column(base, "raw_key", dictionary, tokens)
    else:
        resolved = base.select(
            "*",
            F.lit(None).cast("string").alias("country_name"),
            F.lit(None).cast("string").alias("iso_alpha2"),
            F.lit(None).cast("string").alias("iso_alpha3"),
            F.lit(None).cast("bigint").alias("entity"),
            F.lit(False).alias("resolved"),
            F.lit(False).alias("changed"),
        )

    # Stage 1: the raw cell as text and, for text cells, the text without null tokens.
    stage1 = []
    for m, column in roles.items():
        if column is None:
            stage1 += [F.lit(None).cast("string").alias(f"{m}_cell"), F.lit(None).cast("string").alias(f"{m}_raw"),
                       F.lit(None).cast("string").alias(f"_{m}_text")]
        elif _is_text(resolved, column):
            stage1 += [F.col(column).alias(f"{m}_cell"), F.col(column).alias(f"{m}_raw"),
                       null_tokens_to_null(F.col(column), tokens).alias(f"_{m}_text")]
        else:
            stage1 += [F.col(column).cast("string").alias(f"{m}_cell"), F.lit(None).cast("string").alias(f"{m}_raw"),
                       F.lit(None).cast("string").alias(f"_{m}_text")]
    keep = ["source", "priority", "row_index", "raw_key", "country_name", "iso_alpha2", "iso_alpha3",
            "entity", "resolved", "changed", *extras]
    numeric_raw = [c for m, c in roles.items() if c is not None and not _is_text(resolved, c)]
    s1 = resolved.select(*keep, *dict.fromkeys(numeric_raw), *stage1)

    # Stage 2: parsed numbers and the year.
    stage2 = []
    for m in METRIC_COLUMNS:
        column = roles[m]
        if column is None:
            number = F.lit(None).cast("double")
        elif _is_text(resolved, column):
            number = extract_number(F.col(f"_{m}_text"))
        else:
            number = nan_to_null(F.col(column).cast("double"))
        stage2.append(number.alias(f"{m}_number"))
    s2 = s1.select("*", *stage2)
    year_col = roles["year"]
    if year_col is None:
        s2 = s2.withColumn("year", F.lit(None).cast("bigint"))
    elif _is_text(resolved, year_col):
        s2 = with_year(s2, F.col("_year_text"), "year")
    else:
        n = nan_to_null(F.col(year_col).cast("double"))
        s2 = s2.withColumn("year", F.when(n == F.floor(n), n.cast("bigint")))

    # Stage 3: range checks, flags and kept values from the parsed columns.
    stage3 = []
    for m in METRIC_COLUMNS:
        lo, hi = settings.ranges.bounds(m)
        number = F.col(f"{m}_number")
        ok = within(number, lo, hi)
        stage3 += [
            F.when(ok, number).alias(m),
            (F.col(f"_{m}_text").isNotNull() & number.isNull()).alias(f"{m}_conversion_error"),
            F.coalesce(~ok, F.lit(False)).alias(f"{m}_range_violation"),
        ]
    year_text = year_col is not None and _is_text(resolved, year_col)
    out = s2.select(
        "source",
        "priority",
        "row_index",
        "raw_key",
        "country_name",
        "iso_alpha2",
        "iso_alpha3",
        "entity",
        "resolved",
        "changed",
        *stage3,
        *[F.col(f"{m}_{k}") for m in METRIC_COLUMNS for k in ("cell", "raw", "number")],
        "year",
        "year_cell",
        "year_raw",
        (F.col("year").isNotNull() if year_text else F.lit(False)).alias("year_normalized"),
        *extras,
    )
    return impute(out, spec, settings)


def impute(cleaned: DataFrame, spec: SourceSpec, settings: Settings) -> DataFrame:
    """Apply the configured imputation policies and flag every filled cell.

    The default year fills only sources that have a year role. ``column_mean``
    fills a metric with the mean of its kept values over all rows of the source,
    computed as a one-row aggregate; an all-NULL column stays untouched.
    """
    out = cleaned
    if settings.year_default_active and "year" in spec.roles:
        out = out.withColumn("year_imputed", F.col("year").isNull()).withColumn(
            "year", F.coalesce(F.col("year"), F.lit(int(settings.default_year)).cast("bigint"))
        )
    else:
        out = out.withColumn("year_imputed", F.lit(False))

    policy = settings.missing_imputation
    metrics = [m for m in METRIC_COLUMNS if m in spec.roles]
    if policy == "constant" and settings.fill_value is not None:
        fill = {m: F.lit(float(settings.fill_value)) for m in metrics}
    elif policy == "column_mean" and metrics:
        means = cleaned.agg(*[F.avg(m).alias(f"_mean_{m}") for m in metrics])
        out = out.crossJoin(F.broadcast(means))
        fill = {m: F.col(f"_mean_{m}") for m in metrics}
    else:
        fill = {}
    for m in METRIC_COLUMNS:
        if m in fill:
            out = out.withColumn(f"{m}_imputed", F.col(m).isNull() & fill[m].isNotNull()).withColumn(
                m, F.coalesce(F.col(m), fill[m])
            )
        else:
            out = out.withColumn(f"{m}_imputed", F.lit(False))
    return out.drop(*[f"_mean_{m}" for m in metrics])


def canonical_select(df: DataFrame, with_row: bool = True) -> DataFrame:
    """Exactly the seven canonical columns (optionally after ``row_index``), typed."""
    from ..config import CANONICAL_COLUMNS

    types = {"year": "bigint", "gdp": "double", "population": "double", "life_expectancy": "double"}
    cols = [F.col(c).cast(types.get(c, "string")).alias(c) for c in CANONICAL_COLUMNS]
    return df.select(*(["row_index"] if with_row else []), *cols)
