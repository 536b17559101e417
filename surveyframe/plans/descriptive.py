"""Distributions, rates and compositions of the core table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.functions.columns import parse_packed_date, to_code
from surveyframe.operators import rates, stats
from surveyframe.operators.joins import small_side
from surveyframe.operators.sampling import hashed_sample as sample_rows
from surveyframe.plans.core import (
    AGE_BAND_ORDER_SQL,
    AGE_BAND_SQL,
    CORE_CTE_SQL,
    EMPLOYED_SQL,
    SurveyInputs,
    age_band,
    age_band_order,
    employed,
)


def _core(spark: SparkSession, data_dir: str) -> DataFrame:
    return SurveyInputs.from_folder(spark, data_dir).core()


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core rows by year and right-closed age band (the NULL band is its own row)."""
    core = _core(spark, data_dir)
    return core.groupBy("YEAR", age_band().alias("band"), age_band_order().alias("band_order")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def pay_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly pay trimming bounds of the three variants and the rows each keeps."""
    pay = _core(spark, data_dir).where(F.col("GROSS_WEEKLY_PAY").isNotNull())
    lo, hi = stats.trim_bounds(pay, "GROSS_WEEKLY_PAY", 0.01, 0.99)
    x = F.col("GROSS_WEEKLY_PAY")
    variants = [
        ("upper", None, stats.trim_condition("GROSS_WEEKLY_PAY", None, hi)),
        ("positive_below", 0.0, stats.trim_condition("GROSS_WEEKLY_PAY", None, hi, above=0.0)),
        ("central", lo, stats.trim_condition("GROSS_WEEKLY_PAY", lo, hi)),
    ]
    agg = pay.agg(F.count(x).alias("total"), *[F.count_if(cond).alias(f"k__{name}") for name, _, cond in variants])
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("variant"),
                F.lit(low).cast("double").alias("lower"),
                F.lit(hi).cast("double").alias("upper"),
                F.col(f"k__{name}").alias("kept"),
                F.col("total").alias("total"),
            )
            for name, low, _ in variants
        ]
    )
    return agg.select(F.inline(rows))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of the core numeric columns (2 places)."""
    return stats.describe_numeric(_core(spark, data_dir), presets.NUMERIC_SUMMARY_COLUMNS)


def pay_tail_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, centre, tail quantiles and top-coding flag of the weekly pay columns."""
    return stats.tail_diagnostics(_core(spark, data_dir), presets.PAY_TAIL_COLUMNS)


def _region_names(inputs: SurveyInputs) -> DataFrame:
    # The lookup is a fixed reference table (one row per region code).
    return inputs.region_lookup().select(F.col("region_code").alias("REGION_CODE"), "region_name")


def regional_rates(inputs: SurveyInputs, core: DataFrame) -> DataFrame:
    """Employment rate by year and region, named from the region lookup."""
    base = core.where(F.col("LABOUR_STATUS").isNotNull() & F.col("REGION_CODE").isNotNull())
    cells = rates.rate_by(base, ["YEAR", "REGION_CODE"], employed())
    return cells.join(small_side(_region_names(inputs)), "REGION_CODE", "left").select(
        "YEAR",
        "REGION_CODE",
        F.coalesce("region_name", "REGION_CODE").alias("region_name"),
        "rows",
        "rate",
    )


def employment_rate_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted employment rate by year and region, with region names."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    return regional_rates(inputs, inputs.core())


def weighted_regional_rates(inputs: SurveyInputs, core: DataFrame) -> DataFrame:
    """Survey-weighted employment rate by year and region beside the unweighted one.

    The unweighted rate counts respondents; the weighted one estimates the
    population rate, so the gap shows where the sample over- or under-covers
    employed people. Rows without a positive weight count only in ``rate``.
    """
    base = core.where(F.col("LABOUR_STATUS").isNotNull() & F.col("REGION_CODE").isNotNull())
    cells = rates.weighted_rate_by(base, ["YEAR", "REGION_CODE"], employed(), F.col("WEIGHT"))
    return cells.join(small_side(_region_names(inputs)), "REGION_CODE", "left").select(
        "YEAR",
        "REGION_CODE",
        F.coalesce("region_name", "REGION_CODE").alias("region_name"),
        "rows",
        "rate",
        "weighted_rows",
        "weight_total",
        "weighted_rate",
        (F.col("weighted_rate") - F.col("rate")).alias("gap"),
    )


def weighted_employment_rate_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted and unweighted employment rate by year and region, with region names."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    return weighted_regional_rates(inputs, inputs.core())


def monthly_rates_from_raw(inputs: SurveyInputs) -> DataFrame:
    """National employment rate per reference month, straight from the raw extracts.

    Missing status counts as not employed; records without a valid reference
    date drop out.
    """
    parts = [
        df.select(
            F.trunc(parse_packed_date("REFDTE"), "month").alias("month"),
            employed_raw("ILODEFR").alias("employed"),
        )
        for _, df in inputs.extracts()
    ]
    raw = parts[0].unionByName(parts[1])
    return rates.rate_by(raw, ["month"], F.col("employed"))


def employed_raw(status: str):
    """1 when the raw status code (trimmed, ``.0`` dropped) is an employed code, else 0."""
    return F.when(to_code(status).isin(list(presets.EMPLOYED_CODES)), F.lit(1)).otherwise(F.lit(0))


def monthly_employment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """National employment rate per reference month (missing status counts as not employed)."""
    return monthly_rates_from_raw(SurveyInputs.from_folder(spark, data_dir)).select("month", "rows", "rate")


def annual_rates(core: DataFrame) -> DataFrame:
    return rates.rate_by(core.where(F.col("LABOUR_STATUS").isNotNull()), ["YEAR"], employed())


def annual_employment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """National employment rate per file year, excluding rows with missing status."""
    return annual_rates(_core(spark, data_dir)).select("YEAR", "rows", "rate")


def weighted_annual_employment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """National employment rate per file year, by respondents and by survey weight.

    The weighted rate is the population estimate; rows with missing status are
    excluded from both, rows without a positive weight only from the weighted one.
    """
    core = _core(spark, data_dir).where(F.col("LABOUR_STATUS").isNotNull())
    cells = rates.weighted_rate_by(core, ["YEAR"], employed(), F.col("WEIGHT"))
    return cells.select(
        "YEAR",
        "rows",
        "rate",
        "weighted_rows",
        "weight_total",
        "weighted_rate",
        (F.col("weighted_rate") - F.col("rate")).alias("gap"),
    )


def regional_monthly(core: DataFrame) -> DataFrame:
    """Employment rate per region and reference month: one series per region."""
    base = core.where(F.col("REF_DATE").isNotNull() & F.col("REGION_CODE").isNotNull())
    return rates.rate_by(base, ["REGION_CODE", F.trunc("REF_DATE", "month").alias("month")], employed()).select(
        "REGION_CODE", "month", "rows", "rate"
    )


def weighted_regional_monthly(core: DataFrame) -> DataFrame:
    """Survey-weighted employment rate per region and reference month.

    ``rate`` is the weighted rate, so the series can feed the same keyed
    forecasting as the unweighted one; ``weighted_rows`` counts the rows with
    a positive weight behind it. A month whose rows carry no positive weight
    has no estimate and is left out, so gap filling carries the last one.
    """
    base = core.where(F.col("REF_DATE").isNotNull() & F.col("REGION_CODE").isNotNull())
    cells = rates.weighted_rate_by(
        base, ["REGION_CODE", F.trunc("REF_DATE", "month").alias("month")], employed(), F.col("WEIGHT")
    )
    return cells.where(F.col("weighted_rate").isNotNull()).select(
        "REGION_CODE", "month", "weighted_rows", F.col("weighted_rate").alias("rate")
    )


def weighted_regional_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted employment rate per region and reference month, gaps not filled."""
    return weighted_regional_monthly(_core(spark, data_dir))


def regional_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment rate per region and reference month, gaps not filled."""
    return regional_monthly(_core(spark, data_dir))


def status_shares(inputs: SurveyInputs, core: DataFrame, weighted: bool = False) -> DataFrame:
    """Labour status label shares within each year, zero cells included.

    ``weighted`` adds the share of the survey weight beside the share of rows.
    """
    labels = (
        inputs.code_labels()
        .where(F.col("variable") == "ILODEFR")
        .select(F.col("code").alias("LABOUR_STATUS"), F.col("label").alias("_label"))
        .distinct()
    )
    base = core.where(F.col("LABOUR_STATUS").isNotNull()).join(small_side(labels), "LABOUR_STATUS", "left")
    base = base.select("YEAR", F.coalesce("_label", F.lit("Other")).alias("status_label"), "WEIGHT")
    weight = F.col("WEIGHT") if weighted else None
    return rates.share_within(base, "YEAR", "status_label", zero_fill=True, weight=weight)


def status_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent share of each labour status label within each year, zero cells included."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    return status_shares(inputs, inputs.core())


def weighted_status_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each labour status label within each year by rows and by survey weight.

    The weighted share estimates the population's status mix; set beside the
    row share it shows which statuses the sample over- or under-represents.
    """
    inputs = SurveyInputs.from_folder(spark, data_dir)
    return status_shares(inputs, inputs.core(), weighted=True)


def top_outcome_shares(core: DataFrame, k: int = 5) -> DataFrame:
    base = core.where(F.col("OUTCOME_STATUS").isNotNull()).select("YEAR", "OUTCOME_STATUS")
    return rates.share_within(rates.keep_top_categories(base, "OUTCOME_STATUS", k), "YEAR", "OUTCOME_STATUS")


def top_outcome_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of outcome status within year, for the five commonest outcomes overall."""
    return top_outcome_shares(_core(spark, data_dir))


STUDY_YEARS = (2019, 2020, 2021, 2022, 2023, 2024)


def rate_pivot(inputs: SurveyInputs, core: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Regions by year of the employment rate; codes sharing a name are pooled by row count."""
    cells = regional_rates(inputs, core)
    pooled = cells.groupBy("region_name", "YEAR").agg(
        (F.sum(F.col("rate") * F.col("rows")) / F.sum("rows")).alias("rate")
    )
    return rates.pivot_wide(pooled, "region_name", "YEAR", "rate", list(years), [f"y{y}" for y in years])


def region_year_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of employment rate: one row per region name, one column per year."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    return rate_pivot(inputs, inputs.core())


def pay_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of six core numeric columns (36 ordered pairs)."""
    return stats.correlation_matrix(_core(spark, data_dir), presets.CORRELATION_COLUMNS)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of age with counts and the mean age."""
    core = _core(spark, data_dir)
    return stats.histogram(core, "AGE", 40, F.avg("_v"), "mean_age")


def trimmed_pay(core: DataFrame) -> DataFrame:
    pay = core.where(F.col("GROSS_WEEKLY_PAY").isNotNull())
    return stats.trim_by_quantile(pay, "GROSS_WEEKLY_PAY", lower=None, upper=0.99)


def trimmed_pay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of weekly pay at or below its 99th percentile, with the median."""
    kept = trimmed_pay(_core(spark, data_dir))
    return stats.histogram(kept, "GROSS_WEEKLY_PAY", 50, F.median("_v"), "median_pay")


def age_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age on 200 grid points, scaled to the 40-bin histogram."""
    return stats.density_curve(_core(spark, data_dir), "AGE", points=200, hist_bins=40)


def positive_pay_below_p99(core: DataFrame) -> DataFrame:
    pay = core.where(F.col("GROSS_WEEKLY_PAY").isNotNull())
    return stats.trim_by_quantile(pay, "GROSS_WEEKLY_PAY", lower=None, upper=0.99, above=0.0)


def pay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of positive weekly pay below its 99th percentile."""
    return stats.box_stats(positive_pay_below_p99(_core(spark, data_dir)), "GROSS_WEEKLY_PAY")


def class_balance(core: DataFrame) -> DataFrame:
    rows = core.where(F.col("AGE").isNotNull() & F.col("YEAR").isNotNull())
    agg = rows.agg(F.count(F.lit(1)).alias("_n"), F.sum(employed()).alias("_e"))
    n, e = F.col("_n"), F.coalesce(F.col("_e"), F.lit(0)).cast("bigint")
    cells = F.array(
        F.struct(F.lit(0).alias("employed"), (n - e).alias("rows")),
        F.struct(F.lit(1).alias("employed"), e.alias("rows")),
    )
    return agg.select("_n", F.inline(cells)).select(
        "employed", "rows", F.when(F.col("_n") > 0, F.col("rows") * 100.0 / F.col("_n")).alias("pct")
    )


def employment_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of employed and not employed rows among the classifier's rows."""
    return class_balance(_core(spark, data_dir))


def hashed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible sample of min(50,000, rows) core rows by seeded MD5 of person and year."""
    core = _core(spark, data_dir).select("PERSON_ID", "YEAR", "SOURCE_PERIOD")
    out = sample_rows(core, presets.SEGMENT_SAMPLE, ["PERSON_ID", "YEAR"], seed=presets.SEED)
    return out.select("PERSON_ID", "YEAR", "SOURCE_PERIOD", "sample_key")


# Reference SQL (DuckDB) of the queries above, over the raw tables.

AGE_BAND_COUNTS_SQL = (
    f"WITH {CORE_CTE_SQL} SELECT YEAR, {AGE_BAND_SQL} AS band, {AGE_BAND_ORDER_SQL} AS band_order, "
    "COUNT(*) AS rows FROM core GROUP BY ALL"
)

ANNUAL_EMPLOYMENT_RATE_SQL = (
    f"WITH {CORE_CTE_SQL} SELECT YEAR, COUNT(*) AS rows, 100.0 * SUM({EMPLOYED_SQL}) / COUNT(*) AS rate "
    "FROM core WHERE LABOUR_STATUS IS NOT NULL GROUP BY YEAR"
)

WEIGHTED_ANNUAL_EMPLOYMENT_RATE_SQL = (
    f"WITH {CORE_CTE_SQL}, cells AS (SELECT YEAR, COUNT(*) AS rows, "
    f"100.0 * SUM({EMPLOYED_SQL}) / COUNT(*) AS rate, "
    "COUNT(CASE WHEN WEIGHT > 0 THEN 1 END) AS weighted_rows, "
    "SUM(CASE WHEN WEIGHT > 0 THEN WEIGHT END) AS weight_total, "
    f"100.0 * SUM(CASE WHEN WEIGHT > 0 THEN WEIGHT * {EMPLOYED_SQL} END) "
    "/ NULLIF(SUM(CASE WHEN WEIGHT > 0 THEN WEIGHT END), 0) AS weighted_rate FROM core "
    "WHERE LABOUR_STATUS IS NOT NULL AND YEAR IS NOT NULL GROUP BY YEAR) "
    "SELECT YEAR, rows, rate, weighted_rows, weight_total, weighted_rate, weighted_rate - rate AS gap FROM cells"
)

EMPLOYMENT_RATE_BY_REGION_YEAR_SQL = (
    f"WITH {CORE_CTE_SQL}, cells AS (SELECT YEAR, REGION_CODE, COUNT(*) AS rows, "
    f"100.0 * SUM({EMPLOYED_SQL}) / COUNT(*) AS rate FROM core "
    "WHERE LABOUR_STATUS IS NOT NULL AND REGION_CODE IS NOT NULL GROUP BY YEAR, REGION_CODE) "
    "SELECT c.YEAR, c.REGION_CODE, coalesce(r.region_name, c.REGION_CODE) AS region_name, c.rows, c.rate "
    "FROM cells c LEFT JOIN region_lookup r ON r.region_code = c.REGION_CODE"
)

WEIGHTED_EMPLOYMENT_RATE_BY_REGION_YEAR_SQL = (
    f"WITH {CORE_CTE_SQL}, cells AS (SELECT YEAR, REGION_CODE, COUNT(*) AS rows, "
    f"100.0 * SUM({EMPLOYED_SQL}) / COUNT(*) AS rate, "
    "COUNT(CASE WHEN WEIGHT > 0 THEN 1 END) AS weighted_rows, "
    "SUM(CASE WHEN WEIGHT > 0 THEN WEIGHT END) AS weight_total, "
    f"100.0 * SUM(CASE WHEN WEIGHT > 0 THEN WEIGHT * {EMPLOYED_SQL} END) "
    "/ NULLIF(SUM(CASE WHEN WEIGHT > 0 THEN WEIGHT END), 0) AS weighted_rate FROM core "
    "WHERE LABOUR_STATUS IS NOT NULL AND REGION_CODE IS NOT NULL GROUP BY YEAR, REGION_CODE) "
    "SELECT c.YEAR, c.REGION_CODE, coalesce(r.region_name, c.REGION_CODE) AS region_name, c.rows, c.rate, "
    "c.weighted_rows, c.weight_total, c.weighted_rate, c.weighted_rate - c.rate AS gap "
    "FROM cells c LEFT JOIN region_lookup r ON r.region_code = c.REGION_CODE"
)

REGIONAL_MONTHLY_RATES_SQL = (
    f"WITH {CORE_CTE_SQL} SELECT REGION_CODE, CAST(date_trunc('month', REF_DATE) AS DATE) AS month, "
    f"COUNT(*) AS rows, 100.0 * SUM({EMPLOYED_SQL}) / COUNT(*) AS rate FROM core "
    "WHERE REF_DATE IS NOT NULL AND REGION_CODE IS NOT NULL GROUP BY ALL"
)

WEIGHTED_REGIONAL_MONTHLY_RATES_SQL = (
    f"WITH {CORE_CTE_SQL}, cells AS (SELECT REGION_CODE, CAST(date_trunc('month', REF_DATE) AS DATE) AS month, "
    "COUNT(CASE WHEN WEIGHT > 0 THEN 1 END) AS weighted_rows, "
    f"100.0 * SUM(CASE WHEN WEIGHT > 0 THEN WEIGHT * {EMPLOYED_SQL} END) "
    "/ NULLIF(SUM(CASE WHEN WEIGHT > 0 THEN WEIGHT END), 0) AS rate FROM core "
    "WHERE REF_DATE IS NOT NULL AND REGION_CODE IS NOT NULL GROUP BY ALL) "
    "SELECT * FROM cells WHERE rate IS NOT NULL"
)

MONTHLY_EMPLOYMENT_RATE_SQL = (
    f"WITH {CORE_CTE_SQL} SELECT CAST(date_trunc('month', REF_DATE) AS DATE) AS month, COUNT(*) AS rows, "
    "100.0 * SUM(CASE WHEN LABOUR_STATUS IN ('1', '4') THEN 1 ELSE 0 END) / COUNT(*) AS rate "
    "FROM core WHERE REF_DATE IS NOT NULL GROUP BY ALL"
)

STATUS_SHARE_BY_YEAR_SQL = (
    f"WITH {CORE_CTE_SQL}, labelled AS (SELECT YEAR, coalesce(l.label, 'Other') AS status_label FROM core "
    "LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE variable = 'ILODEFR') l "
    "ON l.code = core.LABOUR_STATUS WHERE LABOUR_STATUS IS NOT NULL), "
    "counts AS (SELECT YEAR, status_label, COUNT(*) AS n FROM labelled GROUP BY ALL), "
    "grid AS (SELECT y.YEAR, s.status_label FROM (SELECT DISTINCT YEAR FROM counts) y, "
    "(SELECT DISTINCT status_label FROM counts) s), "
    "filled AS (SELECT g.YEAR, g.status_label, coalesce(c.n, 0) AS count FROM grid g "
    "LEFT JOIN counts c USING (YEAR, status_label)) "
    "SELECT YEAR, status_label, CAST(count AS BIGINT) AS count, "
    "100.0 * count / SUM(count) OVER (PARTITION BY YEAR) AS percent FROM filled"
)

WEIGHTED_STATUS_SHARE_BY_YEAR_SQL = (
    f"WITH {CORE_CTE_SQL}, labelled AS (SELECT YEAR, coalesce(l.label, 'Other') AS status_label, "
    "CASE WHEN WEIGHT > 0 THEN WEIGHT END AS w FROM core "
    "LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE variable = 'ILODEFR') l "
    "ON l.code = core.LABOUR_STATUS WHERE LABOUR_STATUS IS NOT NULL), "
    "counts AS (SELECT YEAR, status_label, COUNT(*) AS n, SUM(w) AS wt FROM labelled GROUP BY ALL), "
    "grid AS (SELECT y.YEAR, s.status_label FROM (SELECT DISTINCT YEAR FROM counts) y, "
    "(SELECT DISTINCT status_label FROM counts) s), "
    "filled AS (SELECT g.YEAR, g.status_label, coalesce(c.n, 0) AS count, coalesce(c.wt, 0.0) AS weight_total "
    "FROM grid g LEFT JOIN counts c USING (YEAR, status_label)) "
    "SELECT YEAR, status_label, CAST(count AS BIGINT) AS count, "
    "100.0 * count / SUM(count) OVER (PARTITION BY YEAR) AS percent, weight_total, "
    "100.0 * weight_total / NULLIF(SUM(weight_total) OVER (PARTITION BY YEAR), 0) AS weighted_percent FROM filled"
)

TOP_OUTCOME_SHARE_BY_YEAR_SQL = (
    f"WITH {CORE_CTE_SQL}, base AS (SELECT YEAR, OUTCOME_STATUS FROM core WHERE OUTCOME_STATUS IS NOT NULL), "
    "top AS (SELECT OUTCOME_STATUS FROM base GROUP BY OUTCOME_STATUS ORDER BY COUNT(*) DESC, OUTCOME_STATUS LIMIT 5), "
    "counts AS (SELECT YEAR, OUTCOME_STATUS, COUNT(*) AS count FROM base WHERE OUTCOME_STATUS IN "
    "(SELECT OUTCOME_STATUS FROM top) GROUP BY ALL) "
    "SELECT YEAR, OUTCOME_STATUS, count, 100.0 * count / SUM(count) OVER (PARTITION BY YEAR) AS percent FROM counts"
)

EMPLOYMENT_CLASS_BALANCE_SQL = (
    f"WITH {CORE_CTE_SQL}, rows AS (SELECT {EMPLOYED_SQL} AS employed FROM core "
    "WHERE AGE IS NOT NULL AND YEAR IS NOT NULL), classes AS (SELECT * FROM (VALUES (0), (1)) t(employed)) "
    "SELECT c.employed, CAST(COUNT(r.employed) AS BIGINT) AS rows, "
    "100.0 * COUNT(r.employed) / (SELECT COUNT(*) FROM rows) AS pct FROM classes c "
    "LEFT JOIN rows r USING (employed) GROUP BY c.employed"
)


def _summary_sql(column: str) -> str:
    return (
        f"SELECT '{column}' AS variable, COUNT({column}) AS n, round_even(AVG({column}), 2) AS mean, "
        f"round_even(CASE WHEN COUNT({column}) >= 2 THEN STDDEV_SAMP({column}) END, 2) AS sd, "
        f"round_even(MIN({column}), 2) AS min, round_even(quantile_cont({column}, 0.25), 2) AS p25, "
        f"round_even(quantile_cont({column}, 0.5), 2) AS p50, round_even(quantile_cont({column}, 0.75), 2) AS p75, "
        f"round_even(MAX({column}), 2) AS max FROM core"
    )


NUMERIC_SUMMARY_SQL = f"WITH {CORE_CTE_SQL} " + " UNION ALL ".join(
    _summary_sql(c) for c in presets.NUMERIC_SUMMARY_COLUMNS
)

PAY_TRIM_BOUNDS_SQL = (
    f"WITH {CORE_CTE_SQL}, pay AS (SELECT GROSS_WEEKLY_PAY AS x FROM core WHERE GROSS_WEEKLY_PAY IS NOT NULL), "
    "q AS (SELECT quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.99) AS p99, COUNT(*) AS total FROM pay) "
    "SELECT 'upper' AS variant, CAST(NULL AS DOUBLE) AS lower, p99 AS upper, "
    "(SELECT COUNT(*) FROM pay WHERE x <= p99) AS kept, total FROM q UNION ALL "
    "SELECT 'positive_below', 0.0, p99, (SELECT COUNT(*) FROM pay WHERE x > 0 AND x < p99), total FROM q UNION ALL "
    "SELECT 'central', p01, p99, (SELECT COUNT(*) FROM pay WHERE x >= p01 AND x <= p99), total FROM q"
)

HASHED_SAMPLE_SQL = (
    f"WITH {CORE_CTE_SQL} SELECT PERSON_ID, YEAR, SOURCE_PERIOD, "
    "md5('42:' || PERSON_ID || ':' || CAST(YEAR AS VARCHAR)) AS sample_key FROM core "
    "ORDER BY sample_key, PERSON_ID, YEAR LIMIT 50000"
)


def _corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    corr = f"corr({y}, {x}) FILTER (WHERE {both})"
    return (
        f"SELECT '{x}' AS x, '{y}' AS y, COUNT(*) FILTER (WHERE {both}) AS pair_rows, "
        f"CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2 AND VAR_POP({x}) FILTER (WHERE {both}) > 0 "
        f"AND VAR_POP({y}) FILTER (WHERE {both}) > 0 THEN "
        + ("1.0" if x == y else corr)
        + " END AS corr FROM core"
    )


PAY_CORRELATION_MATRIX_SQL = f"WITH {CORE_CTE_SQL} " + " UNION ALL ".join(
    _corr_sql(x, y) for x in presets.CORRELATION_COLUMNS for y in presets.CORRELATION_COLUMNS
)

AGE_HISTOGRAM_SQL = (
    f"WITH {CORE_CTE_SQL}, v AS (SELECT AGE AS x FROM core WHERE AGE IS NOT NULL), "
    "s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, AVG(x) AS mean_age FROM v), "
    "b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE LEAST(CAST(FLOOR((v.x - s.lo) / ((s.hi - s.lo) / 40)) AS INTEGER) + 1, 40) END AS bin "
    "FROM v, s), c AS (SELECT bin, COUNT(*) AS rows FROM b GROUP BY bin) "
    "SELECT g.bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 40) AS lo, "
    "CASE WHEN g.bin = 40 THEN s.hi ELSE s.lo + g.bin * ((s.hi - s.lo) / 40) END AS hi, "
    "CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, s.mean_age "
    "FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41)) g CROSS JOIN s LEFT JOIN c USING (bin)"
)

REGION_YEAR_RATE_PIVOT_SQL = (
    f"WITH {CORE_CTE_SQL}, cells AS (SELECT YEAR, coalesce(r.region_name, c.REGION_CODE) AS region_name, "
    f"COUNT(*) AS rows, SUM({EMPLOYED_SQL}) AS employed FROM core c "
    "LEFT JOIN region_lookup r ON r.region_code = c.REGION_CODE "
    "WHERE c.LABOUR_STATUS IS NOT NULL AND c.REGION_CODE IS NOT NULL GROUP BY ALL) "
    "SELECT region_name, "
    + ", ".join(
        f"100.0 * SUM(employed) FILTER (WHERE YEAR = {y}) / SUM(rows) FILTER (WHERE YEAR = {y}) AS y{y}"
        for y in STUDY_YEARS
    )
    + " FROM cells GROUP BY region_name"
)


def _tail_sql(column: str) -> str:
    return (
        f"SELECT '{column}' AS variable, 100.0 * COUNT({column}) / COUNT(*) AS coverage_pct, AVG({column}) AS mean, "
        f"quantile_cont({column}, 0.5) AS median, quantile_cont({column}, 0.95) AS p95, "
        f"quantile_cont({column}, 0.99) AS p99, MAX({column}) AS max, "
        f"ABS(quantile_cont({column}, 0.99) - MAX({column})) <= 1e-8 + 1e-5 * ABS(MAX({column})) AS top_coded FROM core"
    )


PAY_TAIL_DIAGNOSTICS_SQL = f"WITH {CORE_CTE_SQL} " + " UNION ALL ".join(_tail_sql(c) for c in presets.PAY_TAIL_COLUMNS)

TRIMMED_PAY_HISTOGRAM_SQL = (
    f"WITH {CORE_CTE_SQL}, pay AS (SELECT GROSS_WEEKLY_PAY AS x FROM core WHERE GROSS_WEEKLY_PAY IS NOT NULL), "
    "v AS (SELECT x FROM pay WHERE x <= (SELECT quantile_cont(x, 0.99) FROM pay)), "
    "s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, quantile_cont(x, 0.5) AS median_pay FROM v), "
    "b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE LEAST(CAST(FLOOR((v.x - s.lo) / ((s.hi - s.lo) / 50)) AS INTEGER) + 1, 50) END AS bin "
    "FROM v, s), c AS (SELECT bin, COUNT(*) AS rows FROM b GROUP BY bin) "
    "SELECT g.bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 50) AS lo, "
    "CASE WHEN g.bin = 50 THEN s.hi ELSE s.lo + g.bin * ((s.hi - s.lo) / 50) END AS hi, "
    "CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, s.median_pay "
    "FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)) g CROSS JOIN s LEFT JOIN c USING (bin)"
)

PAY_BOX_STATS_SQL = (
    f"WITH {CORE_CTE_SQL}, pay AS (SELECT GROSS_WEEKLY_PAY AS x FROM core WHERE GROSS_WEEKLY_PAY IS NOT NULL), "
    "v AS (SELECT x FROM pay WHERE x > 0 AND x < (SELECT quantile_cont(x, 0.99) FROM pay)), "
    "q AS (SELECT COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, "
    "quantile_cont(x, 0.75) AS q3 FROM v), "
    "w AS (SELECT MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low, "
    "MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM v, q) "
    "SELECT n, q1, median, q3, whisker_low, whisker_high, "
    "(SELECT COUNT(*) FROM v WHERE x < whisker_low OR x > whisker_high) AS outliers FROM q, w"
)

AGE_DENSITY_CURVE_SQL = (
    f"WITH {CORE_CTE_SQL}, v AS (SELECT AGE AS x FROM core WHERE AGE IS NOT NULL), "
    "s AS (SELECT COUNT(*) AS n, STDDEV_SAMP(x) AS sd, MIN(x) AS lo, MAX(x) AS hi FROM v), "
    "p AS (SELECT CAST(range AS INTEGER) AS point, s.lo + (range - 1) * (s.hi - s.lo) / 199 AS x, "
    "s.sd * POWER(CAST(s.n AS DOUBLE), -0.2) AS h, s.n, s.sd, s.lo, s.hi FROM range(1, 201), s), "
    "d AS (SELECT p.point, ANY_VALUE(p.x) AS x, ANY_VALUE(p.n) AS n, ANY_VALUE(p.hi - p.lo) AS span, "
    "CASE WHEN ANY_VALUE(p.sd) > 0 THEN SUM(EXP(-0.5 * POWER((p.x - v.x) / p.h, 2))) "
    "/ (ANY_VALUE(p.h) * SQRT(2 * PI()) * ANY_VALUE(p.n)) END AS density FROM p, v GROUP BY p.point) "
    "SELECT point, x, density, density * n * span / 40 AS count_scale FROM d"
)
