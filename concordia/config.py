"""Settings for a reconciliation run.

Every threshold, range, policy and vocabulary used by the jobs lives here as a
frozen dataclass, so a run is fully described by one ``Settings`` value and the
values become literals in the Spark plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The canonical output schema, in output order.
CANONICAL_COLUMNS = (
    "country_name",
    "iso_alpha2",
    "iso_alpha3",
    "gdp",
    "population",
    "year",
    "life_expectancy",
)
METRIC_COLUMNS = ("gdp", "population", "life_expectancy")
VALUE_COLUMNS = ("gdp", "population", "year", "life_expectancy")

# Texts that a CSV reader treats as missing (the pandas reader defaults).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Header candidates per canonical role, in priority order.
ROLE_CANDIDATES = {
    "country_name": ("Country Name", "Country", "country_name", "country", "Nation", "nation", "CountryName", "COUNTRY"),
    "year": ("Year", "year", "YYYY", "Year_Reported", "report_year"),
    "gdp": ("GDP_2023", "GDP", "gdp", "GDP (Trillions USD)", "gdp_usd", "gdp_usd_trillions"),
    "population": ("Population", "population", "pop", "population_millions", "Pop"),
    "life_expectancy": ("Life_Expectancy", "Life Expectancy", "life_expectancy", "LifeExpectancy", "LE"),
}
ROLE_ORDER = ("country_name", "year", "gdp", "population", "life_expectancy")

# Weights of the quality-score deductions (points out of 100).
SCORE_WEIGHTS = {
    "missing": 25.0,
    "duplicates": 10.0,
    "unresolved_country": 20.0,
    "conversion": 15.0,
    "range": 15.0,
    "schema": 15.0,
}
DEDUCTIONS = tuple(SCORE_WEIGHTS)

# Leftmost number in a text cell; the sign binds only to decimals.
NUMBER_PATTERN = r"[-+]?[0-9]*\.[0-9]+|[0-9]+"
# A four-digit 19xx or 20xx year not touching another digit (group 1).
YEAR_PATTERN = r"(?:^|[^0-9])((?:19|20)[0-9]{2})(?:[^0-9]|$)"
# A plain decimal number: optional sign, digits with at most one point before, among or after them, optional exponent.
PLAIN_NUMBER_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
# Stricter form used when telling label columns from number columns: a point must have digits after it.
KEY_NUMBER_PATTERN = r"^\s*[-+]?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*$"

CONFLICT_POLICIES = ("keep_first_non_null", "keep_first_row")
MISSING_POLICIES = ("none", "column_mean", "constant")
MISSING_POLICY_ALIASES = {"mean": "column_mean"}


@dataclass(frozen=True)
class Thresholds:
    """Validation limits, in percent."""

    max_missing_pct: float = 30.0
    max_duplicate_pct: float = 5.0
    max_unresolved_pct: float = 10.0


@dataclass(frozen=True)
class Ranges:
    """Inclusive valid ranges; ``None`` means unbounded."""

    gdp_min: float | None = 0.0
    gdp_max: float | None = None
    population_min: float | None = 0.0
    population_max: float | None = None
    life_expectancy_min: float | None = 0.0
    life_expectancy_max: float | None = 120.0
    year_min: float | None = 1900.0
    year_max: float | None = 2100.0

    def bounds(self, column: str) -> tuple[float | None, float | None]:
        return getattr(self, f"{column}_min"), getattr(self, f"{column}_max")


@dataclass(frozen=True)
class Settings:
    """Everything that parameterizes one harmonization run."""

    conflict_policy: str = "keep_first_non_null"
    missing_imputation: str = "none"
    fill_value: float | None = None
    year_imputation: str = "none"
    default_year: int | None = None
    thresholds: Thresholds = field(default_factory=Thresholds)
    ranges: Ranges = field(default_factory=Ranges)
    null_tokens: tuple[str, ...] = NULL_TOKENS

    def __post_init__(self):
        policy = MISSING_POLICY_ALIASES.get(self.missing_imputation, self.missing_imputation)
        if policy not in MISSING_POLICIES:
            raise ValueError(f"unknown missing_imputation policy: {self.missing_imputation!r}")
        object.__setattr__(self, "missing_imputation", policy)
        if self.conflict_policy not in CONFLICT_POLICIES:
            raise ValueError(f"unknown conflict_policy: {self.conflict_policy!r}")

    @property
    def year_default_active(self) -> bool:
        return self.year_imputation == "default" and self.default_year is not None

    def with_(self, **changes) -> Settings:
        return replace(self, **changes)


DEFAULT_SETTINGS = Settings()
