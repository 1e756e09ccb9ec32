"""Named Parquet tables and the descriptions of the raw indicator sources."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the scan yields fewer splits than cores.

    A table stored as one small file with one row group is read by one task;
    spreading it lets the row-level cleaning use every core. Large inputs
    already have many splits and are left as they are, so no shuffle is added.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the underlying RDD (such as Spark Connect) keep the scan as it is.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class SourceSpec:
    """How one raw source maps onto the canonical schema.

    ``key`` is the raw column holding country labels, ``roles`` maps canonical
    value columns to raw columns and ``order`` is the column that fixes row
    order ("first" means smallest). Columns that are neither key, role nor order
    are extras: they take part in exact-duplicate detection only.
    """

    name: str
    priority: int
    key: str | None
    roles: dict[str, str] = field(default_factory=dict)
    order: str = "row_index"

    def extras(self, df: DataFrame) -> list[str]:
        """Raw columns that are neither key, role nor order; names of cleaned columns are left out."""
        from ..config import CANONICAL_COLUMNS

        used = {self.key, self.order, *self.roles.values(), *CANONICAL_COLUMNS}
        return [c for c in df.columns if c not in used]

    def raw_columns(self, df: DataFrame) -> list[str]:
        return [c for c in df.columns if c != self.order]


ECON_EXPORT = SourceSpec("econ_export", 0, "country_label", {"gdp": "gdp_2023", "population": "population_mn"})
HEALTH_SURVEY = SourceSpec(
    "health_survey", 1, "nation", {"year": "year_text", "life_expectancy": "life_expectancy_text"}
)
REGISTRY_FEED = SourceSpec(
    "registry_feed",
    2,
    "country",
    {"gdp": "gdp_usd", "population": "pop", "year": "report_year", "life_expectancy": "life_exp"},
)
INDICATOR_SOURCES = (ECON_EXPORT, HEALTH_SURVEY, REGISTRY_FEED)


def read_indicator_sources(spark: SparkSession, folder: str, specs=INDICATOR_SOURCES) -> list[tuple[SourceSpec, DataFrame]]:
    """The raw indicator exports with their specs, in priority order."""
    return [(spec, spread(read_table(spark, folder, spec.name))) for spec in sorted(specs, key=lambda s: s.priority)]
