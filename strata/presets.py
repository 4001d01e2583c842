"""Preset data: the values the malaria indicator workload is defined by.

Callers can pass their own lists; these are the defaults every job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

# Names of world, continent and income-group rows; matched exactly and case-sensitively.
AGGREGATE_NAMES = (
    "World",
    "Africa",
    "Asia",
    "Europe",
    "Americas",
    "North America",
    "South America",
    "Oceania",
    "Sub-Saharan Africa",
    "South Asia",
    "East Asia & Pacific",
    "High-income countries",
    "Low-income countries",
    "Lower-middle-income countries",
    "Upper-middle-income countries",
)

# Health region of each of the nineteen mapped countries; every other name is DEFAULT_REGION.
WHO_REGIONS = {
    "Nigeria": "AFRO",
    "Kenya": "AFRO",
    "Tanzania": "AFRO",
    "Uganda": "AFRO",
    "Ghana": "AFRO",
    "Mozambique": "AFRO",
    "India": "SEARO",
    "Bangladesh": "SEARO",
    "Myanmar": "SEARO",
    "Indonesia": "SEARO",
    "Thailand": "SEARO",
    "Brazil": "AMRO",
    "Colombia": "AMRO",
    "Venezuela": "AMRO",
    "Papua New Guinea": "WPRO",
    "Solomon Islands": "WPRO",
    "Sudan": "EMRO",
    "Somalia": "EMRO",
    "Yemen": "EMRO",
}
DEFAULT_REGION = "OTHER"

# Text accepted as a number once trimmed and lower-cased; anything else parses to null.
NUMBER_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$"

# Tags attached to every bronze manifest row.
BRONZE_TAGS = {"pipeline": "indicator-ingest", "layer": "bronze", "source": "publisher"}

# Silver key columns shared by every cleaned table.
ENTITY = "country"
PERIOD = "year"
FLAG = "is_aggregate_region"
PANEL_KEYS = (ENTITY, PERIOD, FLAG)


@dataclass(frozen=True)
class PresetDataset:
    """One dataset of the feature preset: bronze name, source measure column and gold measure name."""

    dataset_name: str
    measure_column: str
    measure: str
    silver_name: str


# The three datasets the feature table is built from, in join order.
FEATURE_PRESET = (
    PresetDataset(
        "malaria_deaths_who",
        "death_count__age_group_allages__sex_both_sexes__cause_malaria",
        "deaths",
        "malaria_deaths",
    ),
    PresetDataset(
        "malaria_death_rate",
        "death_rate100k__age_group_allages__sex_both_sexes__cause_malaria",
        "death_rate_per_100k",
        "malaria_death_rate",
    ),
    PresetDataset(
        "malaria_incidence",
        "sh_mlr_incd_p3",
        "incidence_per_1000",
        "malaria_incidence",
    ),
)

# Measures that get lags (in this order), and the subset that gets trailing means and changes.
LAG_MEASURES = ("death_rate_per_100k", "deaths", "incidence_per_1000")
TREND_MEASURES = ("death_rate_per_100k", "deaths")
LAG_OFFSETS = (1, 2, 3)
TRAILING_ROWS = 3
RATE_MEASURE = "death_rate_per_100k"

# Column order of the feature table.
GOLD_COLUMNS = (
    "country",
    "year",
    "deaths",
    "is_aggregate_region",
    "death_rate_per_100k",
    "incidence_per_1000",
    "death_rate_per_100k_lag1",
    "death_rate_per_100k_lag2",
    "death_rate_per_100k_lag3",
    "deaths_lag1",
    "deaths_lag2",
    "deaths_lag3",
    "incidence_per_1000_lag1",
    "incidence_per_1000_lag2",
    "incidence_per_1000_lag3",
    "death_rate_per_100k_rolling3",
    "deaths_rolling3",
    "death_rate_per_100k_yoy_pct",
    "deaths_yoy_pct",
    "who_region",
    "year_normalized",
    "improving",
)
