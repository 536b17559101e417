"""Settings of the labour-force study, kept in one place.

Every operator takes these values as arguments; the plans pass the presets
below so the studies reproduce the published analysis.
"""

from __future__ import annotations

from dataclasses import dataclass

# Provenance labels of the two raw extracts.
PERIOD_A = "2019-2021"
PERIOD_B = "2022-2024"

# Labour status codes counted as employed (employed, and the under-16 code the
# study also counts).
EMPLOYED_CODES = ("1", "4")

# Right-closed age bands: edges and their labels (en dash).
AGE_EDGES = (0, 15, 24, 34, 44, 54, 64, 100)
AGE_LABELS = ("0–15", "16–24", "25–34", "35–44", "45–54", "55–64", "65+")

# Valid weekly hours are kept in (0, 100].
HOURS_RANGE = (0.0, 100.0)

# Column order of the harmonised core table.
CORE_COLUMNS = (
    "PERSON_ID", "SOURCE_PERIOD", "YEAR", "WEIGHT", "REF_DATE", "AGE", "SEX",
    "LABOUR_STATUS", "OUTCOME_STATUS", "FULLTIME_PARTTIME", "GROSS_WEEKLY_PAY",
    "HOURLY_RATE", "HOURPAY", "HOURS_WORKED_WEEK", "ESTIMATED_WEEKLY_PAY",
    "HIGHEST_QUAL", "HEALTH_LIMITATION", "ETHNICITY", "COUNTRY_NAME", "COUNTRY_CODE",
    "REGION_CODE", "COMBINED_AUTHORITY", "ITL2_CODE", "ITL3_CODE",
)

# Raw survey layout: the order of raw columns in the stacked table. Columns
# outside this list follow in the order they first appear.
RAW_LAYOUT = (
    "IDREF", "FILEYEAR", "NPWT22C", "REFDTE", "AGE", "SEX", "ILODEFR", "IOUTCOME",
    "FTPT", "GRSSWK", "HRRATE", "HOURPAY", "TOTHRS", "USUHR", "ACTHR", "SUMHRS",
    "TTUSHR", "HIQUAL15", "HIQUAL22", "HEALYR", "ETH11EW", "COUNTRY", "CTRY9D",
    "GOR9D", "GOR9DCENSUS2021", "COMBINEDAUTHORITIES", "COMBINEDAUTHORITIESCENSUS2021",
    "ITL221", "ITL321", "ITL221CENSUS2021", "ITL225CENSUS2021", "ITL321CENSUS2021",
    "ITL325CENSUS2021", "UNDY989", "INECAC05", "OCCTXT", "MARSTA", "ILLDAYS1",
    "MARCHK", "WFHOME",
)

# Profiling views of the core table.
COVERAGE_COLUMNS = (
    "AGE", "SEX", "LABOUR_STATUS", "GROSS_WEEKLY_PAY", "HOURLY_RATE",
    "HOURS_WORKED_WEEK", "ESTIMATED_WEEKLY_PAY", "REGION_CODE", "REF_DATE",
)
CODE_COLUMNS = (
    "SEX", "LABOUR_STATUS", "OUTCOME_STATUS", "FULLTIME_PARTTIME", "HIGHEST_QUAL",
    "HEALTH_LIMITATION", "ETHNICITY", "COUNTRY_CODE", "REGION_CODE", "ITL3_CODE",
)
NUMERIC_SUMMARY_COLUMNS = (
    "AGE", "WEIGHT", "GROSS_WEEKLY_PAY", "HOURLY_RATE", "HOURPAY",
    "HOURS_WORKED_WEEK", "ESTIMATED_WEEKLY_PAY",
)
CORRELATION_COLUMNS = (
    "AGE", "WEIGHT", "GROSS_WEEKLY_PAY", "HOURLY_RATE", "HOURPAY", "HOURS_WORKED_WEEK",
)
PAY_TAIL_COLUMNS = ("GROSS_WEEKLY_PAY", "ESTIMATED_WEEKLY_PAY")

# Keep a core column when its missing percent is at most this.
MAX_MISSING_PCT = 85.0

# Seeded hash sampling.
SEED = 42
SEGMENT_SAMPLE = 50_000
RESIDUAL_SAMPLE = 6_000

# Time split.
TRAIN_END_YEAR = 2023
TEST_YEAR = 2024
FALLBACK_QUANTILE = 0.8

BASE_CATEGORIES = ("SEX", "HIGHEST_QUAL", "ETHNICITY", "COUNTRY_CODE", "REGION_CODE")


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int
    max_depth: int
    min_leaf: int
    row_cap: int | None


@dataclass(frozen=True)
class ModelPreset:
    """Features, target and forest settings of one modelling task."""

    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    forest: ForestSettings
    linear_row_cap: int | None = None
    min_test_rows: int = 1


# Outcome status classifiers (multinomial logistic and forest).
OUTCOME_PRESET = ModelPreset(
    target="OUTCOME_STATUS",
    numeric=("AGE", "YEAR", "WEIGHT"),
    categorical=BASE_CATEGORIES + ("FULLTIME_PARTTIME",),
    forest=ForestSettings(num_trees=150, max_depth=18, min_leaf=5, row_cap=250_000),
    linear_row_cap=250_000,
)

# Weekly pay regressions compared in one table (ridge and forest).
PAY_COMPARISON_PRESET = ModelPreset(
    target="GROSS_WEEKLY_PAY",
    numeric=("AGE", "YEAR", "WEIGHT"),
    categorical=BASE_CATEGORIES + ("LABOUR_STATUS", "OUTCOME_STATUS"),
    forest=ForestSettings(num_trees=120, max_depth=16, min_leaf=4, row_cap=None),
)

# Weekly pay regressions of the single-script study.
PAY_PRESET = ModelPreset(
    target="GROSS_WEEKLY_PAY",
    numeric=("AGE", "YEAR", "WEIGHT"),
    categorical=BASE_CATEGORIES + ("LABOUR_STATUS",),
    forest=ForestSettings(num_trees=100, max_depth=15, min_leaf=5, row_cap=None),
    min_test_rows=100,
)

# Settings tried for both pay models: ridge penalties and forest depths.
PAY_CANDIDATES = {"ridge": (0.1, 1.0, 10.0, 100.0, 1000.0), "random_forest": (8.0, 16.0)}
PAY_VALIDATION_YEARS = (2021, 2022, 2023)

# Estimates of weekly pay for people who reported none; no other pay column may inform them.
PAY_ESTIMATE_PRESET = ModelPreset(
    target="reported_pay",
    numeric=("AGE", "YEAR", "HOURS_WORKED_WEEK"),
    categorical=BASE_CATEGORIES + ("FULLTIME_PARTTIME", "HEALTH_LIMITATION"),
    forest=ForestSettings(num_trees=40, max_depth=10, min_leaf=10, row_cap=None),
)

# Binary employment classifier of the monthly study; trains to 2022.
EMPLOYMENT_PRESET = ModelPreset(
    target="employed",
    numeric=("AGE", "YEAR"),
    categorical=BASE_CATEGORIES,
    forest=ForestSettings(num_trees=100, max_depth=15, min_leaf=5, row_cap=200_000),
)
EMPLOYMENT_TRAIN_END = 2022

# Readable names of the employment classifier's source columns.
SOURCE_LABELS = {
    "AGE": "Age",
    "YEAR": "Year",
    "SEX": "Sex",
    "HIGHEST_QUAL": "Highest qualification",
    "ETHNICITY": "Ethnicity",
    "COUNTRY_CODE": "Country",
    "REGION_CODE": "Region",
}

# Segmentation features (k-means and PCA).
SEGMENT_FEATURES = ("AGE", "WEIGHT", "GROSS_WEEKLY_PAY", "HOURLY_RATE")
SEGMENT_K = 4
# Feature sets under which the whole population is segmented; the first feature numbers the segments.
POPULATION_SEGMENTS = {
    "pay": SEGMENT_FEATURES,
    "hourpay": SEGMENT_FEATURES + ("HOURPAY",),
    "hours": ("AGE", "GROSS_WEEKLY_PAY", "HOURLY_RATE", "HOURS_WORKED_WEEK"),
}
SEGMENT_STARTS = 10
ELBOW_KS = tuple(range(2, 9))

# ARIMA candidates of the monthly forecasts: (p, d, q, trend); 'c' is a mean,
# 't' a drift.
ARIMA_CANDIDATES = (
    (1, 0, 0, "c"),
    (2, 0, 0, "c"),
    (1, 1, 0, "t"),
    (1, 1, 1, "t"),
    (2, 1, 0, "t"),
    (2, 1, 1, "t"),
    (3, 1, 0, "t"),
    (0, 1, 1, "t"),
)
FORECAST_HORIZON = 24
BACKTEST_ORIGIN = "2023-12-01"
MIN_FORECAST_SD = 0.02
ANNUAL_HORIZON = 3
ANNUAL_TRAIN_END = 2022
