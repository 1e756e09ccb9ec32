"""Jobs that look beyond one trusted row per country: imputed runs, yearly series and slips of unit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, METRIC_COLUMNS, VALUE_COLUMNS
from ..functions import extract_number, nan_to_null, null_tokens_to_null
from ..operators.dedup import attach_codes
from ..operators.entities import alias_dictionary, lookup_side, resolve_column
from ..operators.medians import positive_medians
from ..session import materialize
from ..sources.tables import ECON_EXPORT, REGISTRY_FEED, read_table, spread
from .indicator_jobs import aliases_table, harmonization, harmonize_by_country_year
from .upload_jobs import new_run_folder


def harmonize_sources_with_imputation(spark: SparkSession, folder: str, default_year: int = 2023, out: str | None = None) -> DataFrame:
    """The harmonized table with gaps filled by column means and a default year, naming the fields that were filled.

    ``missing_value_events`` counts the filled cells of all the country's rows. The
    run's log has one event for each of them.
    """
    run = harmonization(spark, folder, DEFAULT_SETTINGS.with_(missing_imputation="column_mean", year_imputation="default", default_year=default_year))
    run.lineage(("MISSING_VALUE",)).write.mode("errorifexists").parquet(os.path.join(out or new_run_folder(spark, "imputed"), "lineage"))
    columns = ("entity", *VALUE_COLUMNS)

    def first(order: str, names: list[tuple[str, str]]) -> list[Column]:
        return [F.min_by(c, F.when(F.col(given).isNotNull(), F.col(order))).alias(c) for c, given in names]

    flags = [(f"{c}_imputed", c) for c in VALUE_COLUMNS]
    cells = sum((F.col(flag).cast("int") for flag, _ in flags), F.lit(0))
    picked = [(c, c) for c in columns] + flags
    per_source = run.stacked.withColumn("_filled", cells).groupBy("priority", "country_name").agg(*first("row_index", picked), F.sum("_filled").alias("_filled"))
    merged = per_source.groupBy("country_name").agg(*first("priority", picked), F.sum("_filled").cast("bigint").alias("missing_value_events"))
    filled = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(c)) for flag, c in flags]))
    return attach_codes(merged, run.aliases).select("country_name", "iso_alpha2", "iso_alpha3", *VALUE_COLUMNS, filled.alias("imputed_fields"), "missing_value_events")


def yearly_series(known: DataFrame, first_year: int = 1900, last_year: int = 2100) -> DataFrame:
    """Every year from a country's first to its last, gaps between two known values filled along a straight line.

    ``known`` has country_name, year and the metrics, one row per country and year; rows
    outside the given years are left out. ``filled`` names the computed fields.
    """
    rows = known.where(F.col("year").between(first_year, last_year)).select("country_name", "year", *METRIC_COLUMNS)
    years = rows.groupBy("country_name").agg(F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year"))
    every = years.join(rows, ["country_name", "year"], "left")
    country = Window.partitionBy("country_name").orderBy("year")
    ends = {"before": (F.last, country.rowsBetween(Window.unboundedPreceding, -1)), "after": (F.first, country.rowsBetween(1, Window.unboundedFollowing))}
    points = {f"_{m}_{end}": pick(F.when(F.col(m).isNotNull(), F.struct("year", m)), ignorenulls=True).over(rows_) for m in METRIC_COLUMNS for end, (pick, rows_) in ends.items()}
    near = every.select("*", *[point.alias(name) for name, point in points.items()])

    def line(m: str) -> Column:
        before, after = F.col(f"_{m}_before"), F.col(f"_{m}_after")
        return before[m] + (after[m] - before[m]) * (F.col("year") - before["year"]) / (after["year"] - before["year"])

    filled = F.array_compact(F.array(*[F.when(F.col(m).isNull() & line(m).isNotNull(), F.lit(m)) for m in METRIC_COLUMNS]))
    return near.select("country_name", "year", *[F.coalesce(F.col(m), line(m)).alias(m) for m in METRIC_COLUMNS], filled.alias("filled"))


def country_year_series(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """An unbroken yearly series per country from the three exports; logs one event per filled value."""
    series = materialize(yearly_series(harmonize_by_country_year(spark, folder)))
    value = F.coalesce(*[F.when(F.col("source_column") == m, F.col(m)) for m in METRIC_COLUMNS])
    events = series.withColumn("source_column", F.explode("filled")).select(
        "country_name", "year", "source_column", F.lit("MISSING_VALUE").alias("transformation_type"), value.alias("transformed_value"))
    events.write.mode("errorifexists").parquet(os.path.join(out or new_run_folder(spark, "series"), "lineage"))
    return series


def unit_slips(spark: SparkSession, folder: str) -> DataFrame:
    """GDP and population values that are a power of 1000 away from what is usual for their country.

    The median over both exports is what is usual, so a few slips do not move it.
    """
    lookup, parts = lookup_side(alias_dictionary(aliases_table(spark, folder))), []
    for spec in (ECON_EXPORT, REGISTRY_FEED):
        raw = spread(read_table(spark, folder, spec.name))
        types = dict(raw.dtypes)
        cells = [
            F.struct(F.lit(role).alias("field"), (extract_number(null_tokens_to_null(F.col(c))) if types[c] == "string" else nan_to_null(F.col(c))).alias("value"))
            for role, c in spec.roles.items() if role in ("gdp", "population")]
        named = resolve_column(raw, spec.key, lookup).where("country_name <> ''")
        parts.append(named.select(F.lit(spec.name).alias("source_dataset"), "row_index", "country_name", F.inline(F.array(*cells))))
    values = parts[0].unionByName(parts[1]).where("value > 0 and value < double('inf')")
    usual = positive_medians(values, ["field", "country_name"], "value").withColumnRenamed("median", "usual_value")
    power = F.round(F.log10(F.col("value") / F.col("usual_value")) / 3)
    return values.join(usual, ["field", "country_name"]).withColumn("_power", power).where("_power <> 0").select(
        "source_dataset", "field", "row_index", "country_name", "value", "usual_value", F.pow(F.lit(1000.0), "_power").alias("factor"))
