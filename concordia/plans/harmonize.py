"""The harmonization run: many raw sources in, one trusted table plus logs, scores and a gate out.

Plan shape, per source and then across sources::

    raw ─ resolve labels (broadcast lookup) ─ clean in one projection ─┐
                                                                      ├─ stack ─ reduce per (source, key) ─ coalesce by priority ─ codes ─ sort
    raw ─ profile (counts, repeated keys) ─ before-score               │                └─ cross-source conflicts
                                    cleaned ─ duplicate conflicts ────┘

Every output is a lazy DataFrame over the same cleaned frames. The per-source
reduction is the only shuffle of row volume; it is an aggregation with map-side
combining, so a key holding a large share of the rows is absorbed before the
shuffle. Exact-row dedup does not change any first-non-NULL value (a removed
copy always has an earlier twin), so the canonical table does not pay for it;
only the outputs that report copies run it.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CANONICAL_COLUMNS, DEFAULT_SETTINGS, METRIC_COLUMNS, VALUE_COLUMNS, Settings
from ..operators.cleaning import canonical_select, clean_rows
from ..operators.dedup import (
    attach_codes,
    dedup_columns,
    duplicate_conflicts,
    exact_duplicates,
    exact_survivors,
    reduce_by_key,
)
from ..operators.entities import alias_dictionary
from ..operators.lineage import duplicate_events, row_event_counts, row_events
from ..operators.merge import coalesce_by_priority, cross_source_conflicts, merge_presence
from ..operators.quality import profile_dataset, score_table, weighted_quality
from ..operators.validation import gate_status, validation_checks, validation_gate
from ..sources.tables import SourceSpec

FLAG_COLUMNS = [
    *[f"{m}_{s}" for m in METRIC_COLUMNS for s in ("cell", "raw", "number", "conversion_error", "range_violation", "imputed")],
    "year_cell",
    "year_raw",
    "year_normalized",
    "year_imputed",
]
CORE_COLUMNS = ["source", "priority", "row_index", "raw_key", *CANONICAL_COLUMNS, "entity", "resolved", "changed", *FLAG_COLUMNS]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class Harmonization:
    """One harmonization run over ``sources`` (pairs of spec and raw frame) with an alias table.

    ``keys`` is the reduction and merge key, ``('country_name',)`` by default;
    ``('country_name', 'year')`` keeps years apart.
    """

    def __init__(
        self,
        sources: list[tuple[SourceSpec, DataFrame]],
        aliases: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        keys: tuple[str, ...] = ("country_name",),
    ):
        self.sources = sorted(sources, key=lambda s: s[0].priority)
        self.aliases = aliases
        self.settings = settings
        self.keys = tuple(keys)
        self.values = [c for c in VALUE_COLUMNS if c not in self.keys]
        self.names = {spec.priority: spec.name for spec, _ in self.sources}

    # -- cleaning ---------------------------------------------------------
    @cached_property
    def dictionary(self) -> DataFrame:
        return alias_dictionary(self.aliases)

    @cached_property
    def lookup(self) -> DataFrame:
        """The dictionary as the small side of the label join, size-checked once per run."""
        from ..operators.entities import lookup_side

        return lookup_side(self.dictionary)

    @cached_property
    def codes_are_small(self) -> bool:
        from ..operators.entities import MAX_BROADCAST_LABELS

        return self.aliases.limit(MAX_BROADCAST_LABELS + 1).count() <= MAX_BROADCAST_LABELS

    @cached_property
    def cleaned(self) -> dict[str, DataFrame]:
        """Cleaned rows per source name (every row, before dedup)."""
        return {spec.name: clean_rows(spec, raw, self.lookup, self.settings) for spec, raw in self.sources}

    def spec(self, name: str) -> SourceSpec:
        return next(s for s, _ in self.sources if s.name == name)

    def raw(self, name: str) -> DataFrame:
        return next(r for s, r in self.sources if s.name == name)

    @cached_property
    def stacked(self) -> DataFrame:
        """Core cleaned columns of all sources in one frame, told apart by ``source`` and ``priority``."""
        return _union([df.select(*CORE_COLUMNS) for df in self.cleaned.values()])

    def survivors(self, name: str) -> DataFrame:
        """Rows of one source left after exact dedup: ``row_index``, canonical columns, extras, ``copies``."""
        spec = self.spec(name)
        cleaned = self.cleaned[name]
        return exact_survivors(cleaned, dedup_columns(cleaned, spec.extras(self.raw(name))))

    def removed_copies(self, name: str) -> DataFrame:
        spec = self.spec(name)
        cleaned = self.cleaned[name]
        return exact_duplicates(cleaned, dedup_columns(cleaned, spec.extras(self.raw(name))))

    # -- reduction and merge ----------------------------------------------
    @cached_property
    def reduced(self) -> DataFrame:
        """One row per source and key (``priority``, keys, entity, values, rows, first_row)."""
        return reduce_by_key(
            self.stacked, list(self.keys), ["priority"], policy=self.settings.conflict_policy, values=self.values
        )

    @cached_property
    def combined(self) -> DataFrame:
        """Per key the value of the highest-priority source holding one, with provenance columns."""
        return coalesce_by_priority(self.reduced, self.names, list(self.keys), values=self.values)

    @cached_property
    def canonical(self) -> DataFrame:
        """The harmonized table: the seven canonical columns, one row per key, ordered by key."""
        coded = attach_codes(self.combined, self.aliases, self.codes_are_small)
        return canonical_select(coded, with_row=False).orderBy(*[F.asc_nulls_last(k) for k in self.keys])

    def pin(self, *names: str) -> Harmonization:
        """Store the tables that several outputs read, so that each is computed once and all see the same rows.

        All of them are aggregates: a row per key, conflict or source. Cleaned
        rows are never stored; outputs of row volume stream from the source.
        """
        from ..session import materialize

        for name in names or ("reduced", "profiles", "duplicate_conflicts", "lineage_counts", "input_events", "canonical"):
            self.__dict__[name] = materialize(getattr(self, name))
        return self

    def reduction_stats(self) -> DataFrame:
        """Per source: keys found with several rows and rows merged away by the key reduction."""
        from ..operators.dedup import reduction_stats

        return reduction_stats(self.reduced, ["priority"])

    def merge_presence(self) -> DataFrame:
        return merge_presence(self.reduced, self.names, list(self.keys))

    @cached_property
    def cross_conflicts(self) -> DataFrame:
        return cross_source_conflicts(self.reduced, self.names, list(self.keys), values=self.values)

    @cached_property
    def duplicate_conflicts(self) -> DataFrame:
        """Within-source conflicts of every source, with ``source`` naming it."""
        frames = []
        for name, df in self.cleaned.items():
            conf = duplicate_conflicts(df, list(self.keys), fields=self.values, policy=self.settings.conflict_policy)
            frames.append(conf.withColumn("source", F.lit(name)))
        return _union(frames)

    @cached_property
    def conflict_log(self) -> DataFrame:
        """Within-source and cross-source conflicts in one log."""
        key_value = self.keys[0] if len(self.keys) == 1 else None
        dup = self.duplicate_conflicts.select(
            F.lit("duplicate").alias("kind"),
            "source",
            "key_value",
            "field",
            "values",
            "selected_value",
            "policy",
        )
        kv = F.col(key_value) if key_value else F.concat_ws("+", *[F.col(k).cast("string") for k in self.keys])
        cross = self.cross_conflicts.select(
            F.lit("cross_source").alias("kind"),
            "source",
            kv.alias("key_value"),
            "field",
            F.array("selected_value", "other_value").alias("values"),
            "selected_value",
            "policy",
        )
        return dup.unionByName(cross)

    # -- lineage ----------------------------------------------------------
    def lineage(self, types: tuple[str, ...] | None = None) -> DataFrame:
        """Cell-level log of every source's transformations, optionally only of the given event types."""
        frames = [row_events(self.spec(n), df, types) for n, df in self.cleaned.items()]
        if types is None or "DUPLICATE_RESOLUTION" in types:
            for name in self.cleaned:
                conf = self.duplicate_conflicts.filter(F.col("source") == name)
                frames.append(duplicate_events(name, self.removed_copies(name), conf))
        return _union(frames)

    @cached_property
    def lineage_counts(self) -> DataFrame:
        """Events per transformation type, from the cleaning flags and the dedup results."""
        frames = [row_event_counts(self.spec(n), df) for n, df in self.cleaned.items()]
        dup = _union(
            [
                self.survivors(n).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("events"))
                for n in self.cleaned
            ]
        ).agg(F.sum("events").alias("copies")).crossJoin(self.duplicate_conflicts.agg(F.count(F.lit(1)).alias("conf")))
        frames.append(
            dup.select(F.lit("DUPLICATE_RESOLUTION").alias("transformation_type"), (F.col("copies") + F.col("conf")).alias("events"))
        )
        return _union(frames).groupBy("transformation_type").agg(F.sum("events").cast("bigint").alias("events"))

    @cached_property
    def input_events(self) -> DataFrame:
        """One row: conversion errors and range violations over all input rows, before dedup."""
        conv = reduce(lambda a, b: a + b, [F.col(f"{m}_conversion_error").cast("int") for m in METRIC_COLUMNS])
        rng = reduce(lambda a, b: a + b, [F.col(f"{m}_range_violation").cast("int") for m in METRIC_COLUMNS])
        return self.stacked.agg(
            F.coalesce(F.sum(conv), F.lit(0)).cast("bigint").alias("conversion_errors"),
            F.coalesce(F.sum(rng), F.lit(0)).cast("bigint").alias("range_violations"),
        )

    # -- quality and validation -------------------------------------------
    @cached_property
    def profiles(self) -> DataFrame:
        return profile_dataset(self.sources, self.lookup, self.settings.null_tokens)

    @cached_property
    def score_before(self) -> DataFrame:
        return weighted_quality(self.profiles)

    @cached_property
    def score_after(self) -> DataFrame:
        return score_table(self.canonical, self.input_events, CANONICAL_COLUMNS)

    @cached_property
    def validation(self) -> DataFrame:
        return validation_gate(self.canonical, self.settings.thresholds, self.settings.ranges)

    def checks(self) -> DataFrame:
        return validation_checks(self.canonical, (), self.settings.thresholds, self.settings.ranges)

    def status(self) -> DataFrame:
        return gate_status(self.checks())

    def quality_comparison(self) -> DataFrame:
        """Before and after as whole numbers, then each after-deduction."""
        before = self.score_before.select(F.lit("before").alias("item"), F.round("score", 0).alias("value"))
        deductions = ("missing", "duplicates", "unresolved_country", "conversion", "range", "schema")
        items = [("after", F.round("score", 0)), *((f"deduction_{d}", F.col(d)) for d in deductions)]
        return before.unionByName(
            self.score_after.select(F.inline(F.array(*[F.struct(F.lit(k).alias("item"), v.cast("double").alias("value")) for k, v in items])))
        )

    def summary(self) -> DataFrame:
        """One-row run summary built from one-row aggregates; conflicts are counted over all sources."""
        seen: list[str] = []
        for spec, raw in self.sources:
            for c in spec.raw_columns(raw):
                if c not in seen:
                    seen.append(c)
        rows_in = self.profiles.agg(F.sum("row_count").alias("rows_in"))
        kept = self.reduced.agg(F.count(F.lit(1)).alias("_reduced_rows"))
        out = self.canonical.agg(
            F.count(F.lit(1)).alias("rows_out"),
            F.coalesce(
                F.sum(reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in CANONICAL_COLUMNS])), F.lit(0)
            ).alias("missing_after"),
        )
        before = self.profiles.agg(F.sum("missing_cells").alias("missing_before"))
        cross = self.cross_conflicts.agg(F.count(F.lit(1)).alias("cross_conflicts"))
        dup = self.duplicate_conflicts.agg(F.count(F.lit(1)).alias("duplicate_conflicts"))
        events = self.lineage_counts.agg(F.sum("events").alias("lineage_events"))
        sb = self.score_before.select(F.col("score").alias("score_before"))
        sa = self.score_after.select(F.col("score").alias("score_after"))
        st = self.status().select(F.col("status").alias("validation_status"))
        joined = reduce(lambda a, b: a.crossJoin(b), [rows_in, kept, out, before, cross, dup, events, sb, sa, st])
        return joined.select(
            F.col("rows_in").cast("bigint"),
            F.col("rows_out").cast("bigint"),
            F.array(*[F.lit(c) for c in seen]).alias("input_columns"),
            (F.col("rows_in") - F.col("_reduced_rows")).cast("bigint").alias("duplicates_removed"),
            F.col("missing_before").cast("bigint"),
            F.col("missing_after").cast("bigint"),
            F.col("cross_conflicts").cast("bigint"),
            F.col("duplicate_conflicts").cast("bigint"),
            F.col("lineage_events").cast("bigint"),
            "score_before",
            "score_after",
            "validation_status",
        )
