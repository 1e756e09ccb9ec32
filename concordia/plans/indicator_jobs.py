"""Jobs over the three raw indicator exports and the alias table.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame. Sources in priority order: ``econ_export`` (0),
``health_survey`` (1), ``registry_feed`` (2).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, Settings
from ..functions import normalize_label
from ..operators import entities as ent
from ..operators.cleaning import canonical_select, clean_rows
from ..operators.dedup import attach_codes, dedup_columns, exact_duplicates, reduce_by_key, reduction_stats
from ..operators.ordering import with_position
from ..operators.quality import is_missing, profile_columns as _profile_columns
from ..operators.quality import profile_columns_by_key as _profile_by_key
from ..operators.quality import raw_duplicate_rows, source_counts
from ..operators.suggestions import nearest_labels
from ..session import materialize
from ..sources.tables import ECON_EXPORT, HEALTH_SURVEY, INDICATOR_SOURCES, REGISTRY_FEED, read_indicator_sources, read_table
from .harmonize import Harmonization


def aliases_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_aliases")


def harmonization(spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS, keys=("country_name",), specs=INDICATOR_SOURCES) -> Harmonization:
    """The standard run over the three indicator exports."""
    return Harmonization(read_indicator_sources(spark, folder, specs), aliases_table(spark, folder), settings, keys)


def _one_source(spark, folder, spec, settings=DEFAULT_SETTINGS) -> Harmonization:
    return harmonization(spark, folder, settings, specs=(spec,))


# -- entities -----------------------------------------------------------------
def alias_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup from normalized label to canonical entity and codes."""
    return ent.alias_dictionary(aliases_table(spark, folder)).select("label", "canonical", "iso_alpha2", "iso_alpha3")


def alias_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Labels claimed by more than one entity, with the entity that keeps each."""
    return ent.alias_collisions(aliases_table(spark, folder))


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup form of every health_survey nation label."""
    src = read_table(spark, folder, "health_survey")
    return src.select("row_index", F.col("nation").alias("raw"), normalize_label(F.col("nation")).alias("label"))


def resolve_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical entity and ISO codes of every econ_export label."""
    src = read_table(spark, folder, "econ_export").select("row_index", F.col("country_label").alias("raw"))
    dictionary = ent.alias_dictionary(aliases_table(spark, folder))
    return ent.resolve_column(src, "raw", dictionary).select(
        "row_index", "raw", "country_name", "iso_alpha2", "iso_alpha3", "resolved", "changed"
    )


def unresolved_label_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every label no alias resolves, with its cell count and the sources it occurs in."""
    dictionary = ent.alias_dictionary(aliases_table(spark, folder))
    frames = []
    for spec, raw in read_indicator_sources(spark, folder):
        cells = raw.select(F.col(spec.key).cast("string").alias("raw")).filter(~is_missing(raw, spec.key))
        resolved = ent.resolve_column(cells, "raw", dictionary).filter(~F.col("resolved"))
        frames.append(
            resolved.groupBy("country_name").agg(F.count(F.lit(1)).alias("rows")).select(
                "country_name", "rows", F.lit(spec.priority).alias("priority"), F.lit(spec.name).alias("source")
            )
        )
    stacked = reduce(lambda a, b: a.unionByName(b), frames)
    return stacked.groupBy("country_name").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.transform(F.array_sort(F.collect_list(F.struct("priority", "source"))), lambda s: s["source"]).alias("sources"),
    )


def suggest_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """For every label that no alias resolves, the known entities that are spelled most alike."""
    census = unresolved_label_census(spark, folder).where("country_name <> ''").select("country_name", "rows")
    known = ent.alias_dictionary(aliases_table(spark, folder)).select(F.upper("label").alias("known"), "canonical", "position")
    nearest = nearest_labels(census.select(F.col("country_name").alias("label")), known.select(F.col("known").alias("label")))
    entities = F.array_sort(F.collect_set(F.struct("position", "canonical")))
    suggested = nearest.join(known, "known").groupBy("label").agg(F.min("distance").alias("distance"), entities.alias("_entities"))
    return census.join(suggested, F.col("country_name") == F.col("label"), "left").select(
        "country_name", "rows", "distance", F.transform(F.coalesce("_entities", F.array()), lambda e: e["canonical"]).alias("suggestions"))


# -- column cleaning ----------------------------------------------------------
def _cleaned(spark, folder, spec, settings=DEFAULT_SETTINGS) -> DataFrame:
    dictionary = ent.alias_dictionary(aliases_table(spark, folder))
    return clean_rows(spec, read_table(spark, folder, spec.name), dictionary, settings)


def _cleaned_no_lookup(spark, folder, spec, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Cleaning of value columns only, for jobs that do not need country resolution."""
    return clean_rows(spec, read_table(spark, folder, spec.name), None, settings)


def extract_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """First number of every registry_feed gdp_usd cell, flagging cells with none."""
    c = _cleaned_no_lookup(spark, folder, REGISTRY_FEED)
    return c.select(
        "row_index",
        F.col("gdp_raw").alias("raw"),
        F.col("gdp_number").alias("value"),
        F.col("gdp_conversion_error").alias("conversion_error"),
    )


def enforce_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """registry_feed gdp and life expectancy with out-of-range values nulled and flagged."""
    c = _cleaned_no_lookup(spark, folder, REGISTRY_FEED)
    return c.select(
        "row_index",
        "gdp",
        F.col("gdp_range_violation").alias("gdp_violation"),
        "life_expectancy",
        F.col("life_expectancy_range_violation").alias("le_violation"),
    )


def extract_years(spark: SparkSession, folder: str) -> DataFrame:
    """Year of every health_survey year_text cell."""
    c = _cleaned_no_lookup(spark, folder, HEALTH_SURVEY)
    return c.select("row_index", F.col("year_raw").alias("raw"), "year", F.col("year_normalized").alias("normalized"))


def impute_constant(spark: SparkSession, folder: str, fill_value: float = 0.0) -> DataFrame:
    """econ_export population with missing cells filled by a constant."""
    settings = DEFAULT_SETTINGS.with_(missing_imputation="constant", fill_value=fill_value)
    c = _cleaned_no_lookup(spark, folder, ECON_EXPORT, settings)
    return c.select("row_index", "population", F.col("population_imputed").alias("imputed"))


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """econ_export gdp with missing cells filled by the column mean."""
    settings = DEFAULT_SETTINGS.with_(missing_imputation="column_mean")
    c = _cleaned_no_lookup(spark, folder, ECON_EXPORT, settings)
    return c.select("row_index", "gdp", F.col("gdp_imputed").alias("imputed"))


def impute_default_year(spark: SparkSession, folder: str, default_year: int = 2023) -> DataFrame:
    """health_survey years with missing or unparseable ones set to a default year."""
    settings = DEFAULT_SETTINGS.with_(year_imputation="default", default_year=default_year)
    c = _cleaned_no_lookup(spark, folder, HEALTH_SURVEY, settings)
    return c.select("row_index", "year", F.col("year_imputed").alias("imputed"))


def rejected_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric cell that cleaning turned to NULL, with its raw value and the reason."""
    frames = []
    for spec in INDICATOR_SOURCES:
        c = _cleaned_no_lookup(spark, folder, spec)
        for m in ("gdp", "population", "life_expectancy"):
            if m not in spec.roles:
                continue
            kind = F.when(F.col(f"{m}_conversion_error"), F.lit("CONVERSION_ERROR")).when(
                F.col(f"{m}_range_violation"), F.lit("RANGE_VIOLATION")
            )
            frames.append(
                c.filter(F.col(f"{m}_conversion_error") | F.col(f"{m}_range_violation")).select(
                    F.lit(spec.name).alias("source_dataset"),
                    F.lit(m).alias("field"),
                    "row_index",
                    kind.alias("kind"),
                    F.col(f"{m}_raw").alias("raw_text"),
                    F.col(f"{m}_number").alias("raw_number"),
                )
            )
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- schema -------------------------------------------------------------------
def rename_audited(spark: SparkSession, folder: str) -> DataFrame:
    """One schema-mapping event per health_survey row and renamed column."""
    src = read_table(spark, folder, "health_survey")
    renames = [("nation", "country_name"), ("year_text", "year"), ("life_expectancy_text", "life_expectancy")]
    events = F.array(
        *[
            F.struct(F.lit(raw).alias("source_column"), F.col(raw).cast("string").alias("value"))
            for raw, target in renames
            if raw != target
        ]
    )
    return src.select("row_index", F.inline(events)).select(
        F.lit("health_survey").alias("source_dataset"),
        "source_column",
        "row_index",
        F.col("value").alias("original_value"),
        F.col("value").alias("transformed_value"),
        F.lit("SCHEMA_MAPPING").alias("transformation_type"),
    )


def clean_source(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """health_survey cleaned into canonical columns, one row per surviving (non-copy) row.

    The source's raw profile and the log of every change are stored under
    ``out``, or in a new run folder.
    """
    from .publishing import persist_reports
    from .upload_jobs import new_run_folder

    h = _one_source(spark, folder, HEALTH_SURVEY)
    persist_reports(h, out or new_run_folder(spark, "clean-source"), ("profiles", "lineage"))
    return canonical_select(h.survivors("health_survey"))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """econ_export cleaned and deduplicated, with exactly the seven canonical columns."""
    h = _one_source(spark, folder, ECON_EXPORT)
    return canonical_select(h.survivors("econ_export"))


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned econ_export rows that repeat an earlier row, with the row each one repeats."""
    c = _cleaned(spark, folder, ECON_EXPORT)
    return exact_duplicates(c, dedup_columns(c, ECON_EXPORT.extras(read_table(spark, folder, "econ_export"))))


def merge_first_non_null(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """health_survey reduced to one row per country, each column's first non-NULL value.

    The numbers of repeated keys and merged rows, and the values that repeated
    rows disagree on, are stored under ``out``, or in a new run folder.
    """
    from .publishing import write_counted
    from .upload_jobs import new_run_folder

    h = _one_source(spark, folder, HEALTH_SURVEY)
    reduced = materialize(reduce_by_key(h.survivors("health_survey"), ["country_name"], values=["year", "life_expectancy"]))
    out = out or new_run_folder(spark, "merge-rows")
    write_counted(reduction_stats(reduced), os.path.join(out, "reduction"))
    write_counted(h.duplicate_conflicts, os.path.join(out, "duplicate_conflicts"))
    return attach_codes(reduced, h.aliases, h.codes_are_small).select(
        "country_name", "iso_alpha2", "iso_alpha3", "year", "life_expectancy", F.col("rows").cast("bigint").alias("rows_merged")
    )


def keep_first_row(spark: SparkSession, folder: str) -> DataFrame:
    """health_survey reduced to one row per country by keeping its first row whole."""
    h = _one_source(spark, folder, HEALTH_SURVEY)
    reduced = reduce_by_key(h.cleaned["health_survey"], ["country_name"], policy="keep_first_row", values=["year", "life_expectancy"])
    return attach_codes(reduced, h.aliases, h.codes_are_small).select(
        "country_name", F.col("first_row").alias("row_index"), "iso_alpha2", "iso_alpha3", "year", "life_expectancy"
    )


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """health_survey keys whose repeated rows carry different values."""
    h = _one_source(spark, folder, HEALTH_SURVEY)
    return h.duplicate_conflicts.select("key_field", "key_value", "field", "values", "value_count", "selected_value", "policy")


# -- merge --------------------------------------------------------------------
def persist_run(h: Harmonization, out: str, table: str) -> DataFrame:
    """Carry out a whole run: keyed canonical table, then lineage, conflicts, scores, gate and summary reports.

    Reports are written whatever the gate says; the summary's status follows
    the gate. Returns the canonical table in key order.
    """
    from .publishing import persist_reports, replace_keyed_table

    h.pin()
    replace_keyed_table(h.canonical, table, list(h.keys), os.path.join(out, "tables"))
    persist_reports(h, os.path.join(out, "reports"))
    return h.canonical


def harmonize_sources(spark: SparkSession, folder: str, out: str | None = None, table: str = "harmonized_countries") -> DataFrame:
    """One trusted row per country from the three exports, ordered by country.

    The table and the run's reports are stored under ``out``, or in a new run
    folder (see ``persist_run``).
    """
    from .upload_jobs import new_run_folder

    return persist_run(harmonization(spark, folder), out or new_run_folder(spark, "harmonize"), table)


def harmonize_table(spark: SparkSession, folder: str, out: str | None = None, table: str = "harmonized_econ_export") -> DataFrame:
    """econ_export alone harmonized into one row per country, stored with its reports like ``harmonize_sources``."""
    from .upload_jobs import new_run_folder

    return persist_run(_one_source(spark, folder, ECON_EXPORT), out or new_run_folder(spark, "harmonize"), table)


def harmonize_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """The three exports harmonized with (country, year) as the key."""
    return harmonization(spark, folder, keys=("country_name", "year")).canonical


def merge_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which reduced source holds each country, with the econ and registry gdp."""
    h = harmonization(spark, folder)
    return h.merge_presence().select(
        "country_name",
        F.col("in_econ_export").alias("in_econ"),
        F.col("in_health_survey").alias("in_health"),
        F.col("in_registry_feed").alias("in_registry"),
        F.col("econ_export_gdp").alias("econ_gdp"),
        F.col("registry_feed_gdp").alias("registry_gdp"),
    )


def coalesce_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and column the highest-priority value and the source it came from."""
    h = harmonization(spark, folder)
    return h.combined.select(
        "country_name",
        "gdp",
        "gdp_source",
        "population",
        "population_source",
        "year",
        "year_source",
        "life_expectancy",
        "life_expectancy_source",
    )


def cross_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and fields where a later source disagrees with the value already chosen."""
    return harmonization(spark, folder).cross_conflicts


def conflict_log(spark: SparkSession, folder: str) -> DataFrame:
    """All within-source and cross-source conflicts of the run."""
    return harmonization(spark, folder).conflict_log


# -- ordering -----------------------------------------------------------------
def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonized rows in ascending key order with their 1-based positions."""
    table = harmonization(spark, folder).canonical
    return with_position(table, [F.asc_nulls_last("country_name")], "position")


def rank_by_metric(spark: SparkSession, folder: str, top: int | None = None) -> DataFrame:
    """Countries with GDP, highest first, labelled with their life expectancy; ``top`` keeps the first ranks only."""
    from ..functions import short_number

    table = harmonization(spark, folder).canonical.filter(F.col("gdp").isNotNull())
    label = F.when(F.col("life_expectancy").isNull(), F.lit("No Data")).otherwise(
        F.concat(F.lit("Life Exp: "), short_number(F.col("life_expectancy")), F.lit("y"))
    )
    ranked = with_position(table, [F.desc("gdp"), F.asc("country_name")], "rank")
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("rank", "country_name", "gdp", "life_expectancy", label.alias("label"))


def result_page(spark: SparkSession, folder: str, page: int = 2, page_size: int = 50) -> DataFrame:
    """One page of the key-ordered table; the page number is clamped to the last page."""
    rows = sort_by_key(spark, folder)
    pages = rows.agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(page_size))).alias("_pages"))
    chosen = pages.select(F.least(F.greatest(F.lit(page), F.lit(0)), F.col("_pages") - 1).alias("_page"))
    lo = F.col("_page") * page_size + 1
    return (
        rows.crossJoin(chosen)
        .filter((F.col("position") >= lo) & (F.col("position") < lo + page_size))
        .drop("_page")
        .orderBy("position")
    )


# -- profiling and scores -----------------------------------------------------
def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column of every source: type, missing and distinct counts, numeric statistics."""
    return _profile_columns(read_indicator_sources(spark, folder)).drop("column_pos")


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles with HyperLogLog distinct counts (standard error 1%, so within 5% with margin)."""
    return _profile_columns(read_indicator_sources(spark, folder), approximate=True).drop("column_pos", "data_type")


def profile_columns_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells and distinct values of every raw column per source and country, to find where the gaps are."""
    lookup = ent.lookup_side(ent.alias_dictionary(aliases_table(spark, folder)))
    return reduce(lambda a, b: a.unionByName(b), [_profile_by_key(spec, raw, lookup) for spec, raw in read_indicator_sources(spark, folder)])


def missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells of each raw source and their share of all its cells."""
    frames = [source_counts(spec, raw, None) for spec, raw in read_indicator_sources(spark, folder)]
    counts = reduce(lambda a, b: a.unionByName(b), frames)
    return counts.select(
        "source_dataset",
        F.col("rows").cast("bigint"),
        F.col("columns").cast("int"),
        F.col("missing").cast("bigint"),
        F.coalesce(F.try_divide(F.col("missing"), F.col("rows") * F.col("columns")), F.lit(0.0)).alias("missing_ratio"),
    )


def raw_duplicate_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each source's rows whose exact raw country text repeats."""
    frames = []
    for spec, raw in read_indicator_sources(spark, folder):
        rows = raw.agg(F.count(F.lit(1)).alias("rows"))
        frames.append(raw_duplicate_rows(spec, raw).crossJoin(rows))
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.select(
        "source_dataset",
        F.col("rows").cast("bigint"),
        "dup_rows",
        F.coalesce(F.try_divide(F.col("dup_rows"), F.col("rows")), F.lit(0.0)).alias("ratio"),
    )


def resolution_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each source's non-missing labels that resolve to a known entity."""
    dictionary = ent.alias_dictionary(aliases_table(spark, folder))
    frames = [source_counts(spec, raw, dictionary) for spec, raw in read_indicator_sources(spark, folder)]
    counts = reduce(lambda a, b: a.unionByName(b), frames)
    return counts.select(
        "source_dataset",
        F.col("labels").cast("bigint"),
        F.col("resolved").cast("bigint"),
        (F.col("labels") - F.col("resolved")).cast("bigint").alias("unresolved"),
        F.coalesce(F.try_divide(F.col("resolved"), F.col("labels")), F.lit(0.0)).alias("rate"),
    )


def non_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Non-missing text and timestamp cells that are not plain numbers, per source."""
    frames = [source_counts(spec, raw, None) for spec, raw in read_indicator_sources(spark, folder)]
    counts = reduce(lambda a, b: a.unionByName(b), frames)
    return counts.select(
        "source_dataset",
        F.col("non_numeric").cast("bigint"),
        F.coalesce(F.try_divide(F.col("non_numeric"), F.col("rows")), F.lit(0.0)).alias("ratio"),
    )


def profile_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """One raw profile row per source with its score and issues."""
    h = harmonization(spark, folder)
    return h.profiles.select(
        "source_dataset",
        F.col("row_count").cast("bigint"),
        "column_count",
        F.col("duplicate_rows").cast("bigint"),
        "score",
        "missing",
        "duplicates",
        "unresolved_country",
        "conversion",
        "issues",
    )


def weighted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Before-score: per-source raw scores weighted by source size."""
    return harmonization(spark, folder).score_before


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """After-score of the harmonized table."""
    return harmonization(spark, folder).score_after.select(
        "score", "missing", "duplicates", "unresolved_country", "conversion", "range", "schema"
    )


def quality_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-number scores before and after, then each after-deduction."""
    return harmonization(spark, folder).quality_comparison()


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen checks on the harmonized table and the overall status."""
    return harmonization(spark, folder).validation


# -- lineage and summary ------------------------------------------------------
def lineage_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-level log of every transformation of every source."""
    return harmonization(spark, folder).lineage()


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log of every change by cell: where it happened and of which type, then what changed and why."""
    return lineage_log(spark, folder).select(
        "source_dataset", "source_column", "row_index", "transformation_type", "original_value", "transformed_value", "reason")


def lineage_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage events per transformation type."""
    return harmonization(spark, folder).lineage_counts


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the standard harmonization run.

    Its duplicate-conflict count is that of the ``duplicate_conflicts`` job,
    which reports the health survey's repeated keys.
    """
    return harmonization(spark, folder).pin().summary()


def source_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and value field: keys the source holds and values it supplied to the harmonized table.

    A value is supplied by the highest-priority source holding one, so this
    shows how much each export actually drives the output, field by field.
    """
    h = harmonization(spark, folder)
    names = F.create_map(*[x for p, n in sorted(h.names.items()) for x in (F.lit(p), F.lit(n))])
    held = h.reduced.groupBy("priority").agg(F.count(F.lit(1)).alias("keys_held")).select(
        F.element_at(names, F.col("priority")).alias("source"),
        "keys_held",
        F.explode(F.array(*[F.lit(c) for c in h.values])).alias("field"),
    )
    supplied = h.combined.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"{c}_source").alias("source")) for c in h.values]))
    ).groupBy("field", "source").agg(F.count(F.lit(1)).alias("values_supplied"))
    return held.join(F.broadcast(supplied), ["field", "source"], "left").select(
        "source",
        "field",
        F.col("keys_held").cast("bigint").alias("keys_held"),
        F.coalesce("values_supplied", F.lit(0)).cast("bigint").alias("values_supplied"),
    )
