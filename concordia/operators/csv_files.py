"""Cleaning and merging of CSV files whose columns are not known beforehand.

Each parsed file finds its own columns from its header and its cells, as an
expression over the file's row, so one plan serves any number of files. After
cleaning, a file has at most one value per country and field. Those values
merge by their place (upload time, file, line): the earliest place wins. That
merge gives the same result in any order and however often a file is seen, so
batch jobs, streams and requested runs share it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import KEY_NUMBER_PATTERN, METRIC_COLUMNS, NULL_TOKENS, ROLE_ORDER, VALUE_COLUMNS, Ranges
from ..functions import extract_number, extract_year, is_plain_number, null_tokens_to_null, plain_number_value, within
from .dedup import attach_codes
from .entities import resolve_column
from .quality import deductions
from .schema import role_position

#: What a file can say about a country: its values, its entity in the dictionary, and that it occurs at all.
FIELDS = (*VALUE_COLUMNS, "entity", "present")
STATE = "country_name string, field string, place struct<uploaded_at: timestamp, file_id: bigint, row_index: bigint>, value double"


def _cell(row: Column, position: Column) -> Column:
    """The cell at a 1-based position of a line; NULL if it is missing, a null token or the position is NULL."""
    return null_tokens_to_null(F.get(row, position - 1), NULL_TOKENS)


def _likely_key(min_distinct_share: float = 0.8) -> Column:
    """1-based position of the column most likely to hold labels, by the rule of ``infer_key_column``."""

    def column(at: Column) -> Column:
        cells = F.filter(F.transform("rows", lambda row: _cell(row, at)), lambda x: x.isNotNull())
        distinct = F.size(F.array_distinct(cells))
        texty = F.exists(cells, lambda x: ~x.rlike(KEY_NUMBER_PATTERN))
        return F.when(texty | (distinct >= min_distinct_share * F.col("row_count")), F.struct(distinct.alias("distinct"), (-at).alias("at")))

    return -F.array_max(F.transform(F.sequence(F.lit(1), F.size("column_names")), column))["at"]


def find_columns(parsed: DataFrame) -> DataFrame:
    """Usable files with the 1-based position of the column behind each role, and whether it is numeric.

    Adds ``at_<role>`` and, for all roles but the country, ``plain_<role>``: true when every
    non-missing cell is a plain number. Without a country header the key is the
    column most likely to hold labels. A column that several roles claim serves
    the last of them.
    """
    usable = parsed.where("status = 'ok'")
    usable = usable.select("*", *[role_position(F.col("column_names"), role).alias(f"_{role}") for role in ROLE_ORDER])
    usable = usable.withColumn("_country_name", F.when(F.col("_country_name").isNull(), _likely_key()).otherwise(F.col("_country_name")))
    claims = {}
    for place, role in enumerate(ROLE_ORDER):
        taken = F.lit(False)
        for later in ROLE_ORDER[place + 1 :]:
            taken = taken | F.coalesce(F.col(f"_{role}") == F.col(f"_{later}"), F.lit(False))
        claims[role] = F.when(~taken, F.col(f"_{role}")).alias(f"at_{role}")
    placed = usable.select(*parsed.columns, *claims.values())

    def plain(role: str) -> Column:
        return F.forall("rows", lambda row: F.coalesce(is_plain_number(_cell(row, F.col(f"at_{role}"))), F.lit(True)))

    return placed.select("*", *[plain(role).alias(f"plain_{role}") for role in VALUE_COLUMNS])


def clean_files(found: DataFrame, lookup: DataFrame, ranges: Ranges = Ranges()) -> DataFrame:
    """Every data line of the files from ``find_columns`` in canonical columns.

    Returns ``file_id, uploaded_at, row_index, raw_key``, the label's resolution,
    the values (metrics outside their ranges are NULL), per column its header and
    raw text (``<column>_header``, ``<column>_text``), and per metric
    ``<metric>_number`` before the range check.
    """
    headers = [F.get("column_names", F.col(f"at_{r}") - 1).alias(f"{r}_header") for r in ROLE_ORDER]
    facts = ["file_id", "uploaded_at", *[f"at_{r}" for r in ROLE_ORDER], *[f"plain_{r}" for r in VALUE_COLUMNS]]
    lines = found.select(*facts, *headers, F.posexplode("rows").alias("row_index", "_row"))
    kept = [f"plain_{r}" for r in VALUE_COLUMNS] + [f"{r}_header" for r in ROLE_ORDER]
    cells = lines.select(
        "file_id", "uploaded_at", F.col("row_index").cast("bigint").alias("row_index"), *kept,
        _cell(F.col("_row"), F.col("at_country_name")).alias("raw_key"),
        *[_cell(F.col("_row"), F.col(f"at_{r}")).alias(f"{r}_text") for r in VALUE_COLUMNS])
    labelled = resolve_column(cells, "raw_key", lookup)

    def number(role: str) -> Column:
        text = F.col(f"{role}_text")
        return F.when(F.col(f"plain_{role}"), plain_number_value(text)).otherwise(extract_number(text))

    whole = plain_number_value(F.col("year_text"))
    year = F.when(F.col("plain_year"), F.when(whole == F.floor(whole), whole.cast("bigint"))).otherwise(extract_year(F.col("year_text")))
    numbers = labelled.select("*", year.alias("year"), *[number(m).alias(f"{m}_number") for m in METRIC_COLUMNS])
    return numbers.select("*", *[F.when(within(F.col(f"{m}_number"), *ranges.bounds(m)), F.col(f"{m}_number")).alias(m) for m in METRIC_COLUMNS])


def file_values(cleaned: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """For each file, country and field the first value that is not NULL, in the columns of ``STATE``.

    Years and entities are given as doubles. The reduction is combined before
    the shuffle, so a country that holds most lines is no hot key.
    """
    rows = cleaned.withColumn("present", F.lit(1))
    firsts = []
    for field in FIELDS:
        line = F.when(F.col(field).isNotNull(), F.col("row_index"))
        firsts += [F.min_by(F.col(field).cast("double"), line).alias(field), F.min(line).alias(f"_{field}")]
    per_file = rows.groupBy(*extra, "file_id", "uploaded_at", "country_name").agg(*firsts)
    fields = [
        F.struct(F.lit(field).alias("field"), F.struct("uploaded_at", "file_id", F.col(f"_{field}").alias("row_index")).alias("place"), F.col(field).alias("value"))
        for field in FIELDS
    ]
    return per_file.select(*extra, "country_name", F.inline(F.array(*fields))).where(F.col("value").isNotNull())


def first_values(values: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Of each country and field the value with the earliest place; ``values`` may mix files and earlier results."""
    first = F.min(F.struct("place", "value")).alias("_first")
    return values.groupBy(*extra, "country_name", "field").agg(first).select(*extra, "country_name", "field", "_first.place", "_first.value")


def canonical_rows(firsts: DataFrame, aliases: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The canonical table from the first values, one row per country."""
    wide = firsts.groupBy(*extra, "country_name").agg(*[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in FIELDS])
    coded = attach_codes(wide.withColumn("entity", F.col("entity").cast("bigint")), aliases)
    return coded.select(*extra, "country_name", "iso_alpha2", "iso_alpha3", "gdp", "population", F.col("year").cast("bigint").alias("year"), "life_expectancy")


def first_two(values: DataFrame) -> DataFrame:
    """The first value of each country and field with the value that would follow if its file were missing.

    Returns ``country_name, field, place, value, next_place, next_value``. A file has
    one value per country and field, so the next one always comes from another file.
    """
    order = Window.partitionBy("country_name", "field").orderBy("place")
    ranked = values.withColumn("_rank", F.row_number().over(order)).where("_rank <= 2")

    def of(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("_rank") == rank, F.col(column)))

    return ranked.groupBy("country_name", "field").agg(
        of(1, "place").alias("place"), of(1, "value").alias("value"), of(2, "place").alias("next_place"), of(2, "value").alias("next_value"))


def file_events(found: DataFrame, cleaned: DataFrame) -> DataFrame:
    """What cleaning changed: ``file_id, source_column, row_index, transformation_type, original_value, transformed_value``.

    A renamed column is one event of its file, without a line; all others are one per cell.
    """

    def event(kind: str, column: str, before: Column, after: Column, when: Column) -> Column:
        fields = [F.col(f"{column}_header").alias("source_column"), F.lit(kind).alias("transformation_type"), before.alias("original_value"), after.cast("string").alias("transformed_value")]
        return F.when(when, F.struct(*fields))

    events = [event("COUNTRY_NORMALIZATION", "country_name", F.col("raw_key"), F.col("country_name"), F.col("changed"))]
    for m in METRIC_COLUMNS:
        text, number, value = F.col(f"{m}_text"), F.col(f"{m}_number"), F.col(m)
        events += [
            event("NUMERIC_CLEANING", m, text, value, ~F.col(f"plain_{m}") & value.isNotNull() & ~is_plain_number(text)),
            event("CONVERSION_ERROR", m, text, F.lit(None), text.isNotNull() & number.isNull()),
            event("RANGE_VIOLATION", m, text, F.lit(None), number.isNotNull() & value.isNull()),
        ]
    year = F.col("year_text")
    events += [
        event("DATE_NORMALIZATION", "year", year, F.col("year"), ~F.col("plain_year") & F.col("year").isNotNull()),
        event("CONVERSION_ERROR", "year", year, F.lit(None), year.isNotNull() & F.col("year").isNull()),
    ]
    cells = cleaned.select("file_id", "row_index", F.explode(F.array_compact(F.array(*events))).alias("_e")).select("file_id", "_e.source_column", "row_index", "_e.transformation_type", "_e.original_value", "_e.transformed_value")
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.get("column_names", F.col(f"at_{r}") - 1).alias("header")) for r in ROLE_ORDER])
    renamed = found.select("file_id", F.inline(roles)).where("header <> role").select(
        "file_id", F.col("header").alias("source_column"), F.lit(None).cast("bigint").alias("row_index"), F.lit("SCHEMA_MAPPING").alias("transformation_type"),
        F.col("header").alias("original_value"), F.col("role").alias("transformed_value"))
    return renamed.unionByName(cells)


def file_conflicts(values: DataFrame, firsts: DataFrame) -> DataFrame:
    """Values of later files that differ from the one that was chosen for the country and field."""
    chosen = firsts.where(F.col("field").isin(*VALUE_COLUMNS)).select("country_name", "field", F.col("value").alias("selected_value"), F.col("place.file_id").alias("selected_file_id"))
    return values.join(chosen, ["country_name", "field"]).where("value <> selected_value").select(
        "country_name", "field", "selected_file_id", "selected_value", F.col("place.file_id").alias("file_id"), F.col("place.row_index").alias("row_index"), "value")


def file_quality(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Score the raw cells of every usable file; one without a country header loses the points for its schema.

    Labels are counted before they are resolved, so only distinct ones are looked up.
    """
    at = role_position(F.col("column_names"), "country_name")
    lines = parsed.where("status = 'ok'").select("file_id", at.alias("_at"), F.size("column_names").alias("column_count"), F.explode("rows").alias("_row"))
    cells = F.filter(F.transform("_row", lambda x: null_tokens_to_null(x, NULL_TOKENS)), lambda x: x.isNotNull())
    counted = lines.select("file_id", "column_count", F.col("_at").isNotNull().alias("keyed"), _cell(F.col("_row"), F.col("_at")).alias("raw_key"), cells.alias("_cells")).select(
        "file_id", "column_count", "keyed", "raw_key", (F.col("column_count") - F.size("_cells")).alias("missing"), F.size(F.filter("_cells", lambda x: ~is_plain_number(x))).alias("texts"))
    labels = counted.groupBy("file_id", "column_count", "keyed", "raw_key").agg(F.count("*").alias("n"), F.sum("missing").alias("missing"), F.sum("texts").alias("texts"))
    labels = resolve_column(labels, "raw_key", lookup)

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    n, labelled = F.col("n"), F.col("keyed") & F.col("raw_key").isNotNull()
    files = labels.groupBy("file_id", "column_count", "keyed").agg(
        F.sum("n").alias("row_count"), total(F.col("missing")).alias("missing_cells"), total(F.col("texts")).alias("texts"),
        total(F.when(F.col("keyed") & (n > 1), n)).alias("duplicate_rows"), total(F.when(labelled, n)).alias("labels"), total(F.when(labelled & F.col("resolved"), n)).alias("resolved"))
    rows, keyed = F.col("row_count"), F.col("keyed")
    taken = deductions({
        "missing": F.col("missing_cells") / (rows * F.col("column_count")),
        "duplicates": F.col("duplicate_rows") / rows,
        "unresolved_country": F.when(keyed, 1 - F.coalesce(F.try_divide("resolved", "labels"), F.lit(0.0))),
        "conversion": F.col("texts") / rows,
        "schema": F.when(~keyed, F.lit(1.0)),
    })
    names = ("missing", "duplicates", "unresolved_country", "conversion", "schema")
    issues = {
        "no_country_column": ~keyed, "duplicate_keys": F.col("duplicate_rows") > 0, "unresolved_labels": F.col("labels") > F.col("resolved"),
        "non_numeric_strings": F.col("texts") > 0, "missing_cells": F.col("missing_cells") > 0,
    }
    left = F.greatest(F.lit(0.0), 100 - reduce(lambda a, b: a + b, [taken[c] for c in names]))
    return files.select(
        "file_id", rows.cast("bigint").alias("row_count"), F.col("column_count").cast("int").alias("column_count"), "duplicate_rows",
        F.round(left, 2).alias("score"), *[taken[c].alias(c) for c in names], F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in issues.items()])).alias("issues"))
