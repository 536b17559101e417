"""Employment-rate forecasts: per-region monthly series, the national monthly series and the annual rate.

Regional series are one key each, so every region's eight ARIMA candidates are
fitted in parallel. The national cases are the same operators with no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.operators import forecast as fc
from surveyframe.plans.core import CORE_CTE_SQL, EMPLOYED_SQL, SurveyInputs, employed
from surveyframe.plans.descriptive import annual_rates, monthly_rates_from_raw, regional_monthly, weighted_regional_monthly
from surveyframe.sources.sinks import job_folder, write_table

REGION = ["REGION_CODE"]


def _regional_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_monthly(SurveyInputs.from_folder(spark, data_dir).core())


def _written_series(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The regional series, written once: forecasts use it several times, and each would read all records anew."""
    path = f"{job_folder(spark, job, data_dir)}/series"
    return spark.read.parquet(write_table(_regional_series(spark, data_dir), path))


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 month starts after each region's last observed month."""
    return fc.future_periods(_written_series(spark, data_dir, "forecast_calendar"), REGION, presets.FORECAST_HORIZON)


def gap_filled_region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regional monthly rate series on its full calendar, gaps carried forward."""
    return fc.gap_fill(_written_series(spark, data_dir, "gap_filled_region_series"), REGION)


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-value forecast of each regional rate for 24 months, with equal bounds."""
    return fc.persistence_forecast(_written_series(spark, data_dir, "persistence_forecast"), REGION, presets.FORECAST_HORIZON)


def persistence_backtest_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, MAE of the December 2023 last value against the observed 2024 months."""
    return fc.persistence_backtest(
        _written_series(spark, data_dir, "persistence_backtest_mae"), REGION, presets.BACKTEST_ORIGIN, presets.TEST_YEAR
    )


def candidate_table(series: DataFrame, keys: list[str]) -> DataFrame:
    """All ARIMA candidates of every key: backtest MAE, forecast sd and the 24-step refit forecast."""
    return fc.candidate_forecasts(
        fc.gap_fill(series, keys),
        keys,
        presets.ARIMA_CANDIDATES,
        presets.BACKTEST_ORIGIN,
        presets.TEST_YEAR,
        presets.FORECAST_HORIZON,
    )


def arima_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the eight ARIMA candidates ranked by 2024 MAE, then forecast spread."""
    return fc.leaderboard(candidate_table(_written_series(spark, data_dir, "arima_leaderboard"), REGION), REGION)


def chosen_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the best candidate whose forecast is not flat, else the best overall."""
    board = fc.leaderboard(candidate_table(_written_series(spark, data_dir, "chosen_forecaster"), REGION), REGION)
    return fc.choose_forecaster(board, REGION, presets.MIN_FORECAST_SD)


def forecast_job(spark: SparkSession, series: DataFrame, keys: list[str], out_dir: str) -> dict[str, str]:
    """Fit all candidates once, then write the series, candidates, leaderboard, choice and forecast under ``out_dir``.

    The candidate table is written first and read back, so the Python fits run
    once and the three outputs are cut from that written copy.
    """
    series_path = write_table(series, f"{out_dir}/series")
    series = spark.read.parquet(series_path)
    cand_path = write_table(candidate_table(series, keys), f"{out_dir}/candidates")
    cands = spark.read.parquet(cand_path)
    board = fc.leaderboard(cands, keys)
    paths = {"series": series_path, "candidates": cand_path, "leaderboard": write_table(board, f"{out_dir}/leaderboard")}
    chosen = fc.choose_forecaster(spark.read.parquet(paths["leaderboard"]), keys, presets.MIN_FORECAST_SD)
    paths["chosen"] = write_table(chosen, f"{out_dir}/chosen")
    forecast = fc.chosen_forecast(series, cands, spark.read.parquet(paths["chosen"]), keys, presets.FORECAST_HORIZON)
    paths["forecast"] = write_table(forecast, f"{out_dir}/forecast")
    return paths


def regional_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-month forecast with a 95% interval for every region, falling back to persistence."""
    out = job_folder(spark, "regional_rate_forecast", data_dir)
    paths = forecast_job(spark, _regional_series(spark, data_dir), REGION, out)
    return spark.read.parquet(paths["forecast"]).select("REGION_CODE", "month", "forecast", "lower", "upper", "method")


def forecast_backtest(spark: SparkSession, paths: dict[str, str], keys: list[str]) -> DataFrame:
    """Per key, the held-out MAE of the chosen candidate beside a last-value forecast from the same origin.

    Both errors are over the same held-out months of the same written series,
    so ``improvement`` (persistence MAE minus chosen MAE) is positive exactly
    where the chosen model beats carrying the last value forward. Keys with no
    held-out months have NULL errors and no verdict.
    """
    series = spark.read.parquet(paths["series"])
    naive = fc.persistence_backtest(series, keys, presets.BACKTEST_ORIGIN, presets.TEST_YEAR).select(
        *keys, "test_months", F.col("mae").alias("persistence_mae")
    )
    chosen = spark.read.parquet(paths["chosen"]).select(
        *keys, "p", "d", "q", "trend", F.col("mae").alias("chosen_mae"), "non_flat"
    )
    improvement = F.col("persistence_mae") - F.col("chosen_mae")
    return chosen.join(naive, keys, "left").select(
        *keys,
        "p",
        "d",
        "q",
        "trend",
        "non_flat",
        F.coalesce("test_months", F.lit(0)).cast("int").alias("test_months"),
        "chosen_mae",
        "persistence_mae",
        improvement.alias("improvement"),
        (improvement > 0).alias("chosen_beats_persistence"),
    )


def regional_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the 2024 MAE of its chosen ARIMA candidate against a last-value forecast."""
    out = job_folder(spark, "regional_forecast_backtest", data_dir)
    paths = forecast_job(spark, _regional_series(spark, data_dir), REGION, out)
    return forecast_backtest(spark, paths, REGION)


def weighted_regional_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-month forecast with a 95% interval for every region, fitted to survey-weighted monthly rates.

    The same candidates, choice and persistence fallback as the unweighted
    forecast, on the population estimate instead of the sample rate.
    """
    out = job_folder(spark, "weighted_regional_rate_forecast", data_dir)
    series = weighted_regional_monthly(SurveyInputs.from_folder(spark, data_dir).core()).select("REGION_CODE", "month", "rate")
    paths = forecast_job(spark, series, REGION, out)
    return spark.read.parquet(paths["forecast"]).select("REGION_CODE", "month", "forecast", "lower", "upper", "method")


def national_forecast(series: DataFrame) -> DataFrame:
    """Choose among the eight candidates on one national monthly series and forecast 24 months."""
    cands = candidate_table(series, [])
    chosen = fc.choose_forecaster(fc.leaderboard(cands, []), [], presets.MIN_FORECAST_SD)
    return fc.chosen_forecast(series, cands, chosen, [], presets.FORECAST_HORIZON).select(
        "month", "forecast", "lower", "upper", "method", "p", "d", "q"
    )


def national_monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national monthly employment rate: choose among eight candidates and forecast 24 months."""
    series = monthly_rates_from_raw(SurveyInputs.from_folder(spark, data_dir)).select("month", "rate")
    return national_forecast(series)


def annual_table(core: DataFrame) -> DataFrame:
    """Backtest and forecast rows of the automatically ordered ARIMA on the national annual rate."""
    series = annual_rates(core).select("YEAR", "rate")
    return fc.auto_arima_backtest_and_forecast(
        series, [], "YEAR", "rate", presets.ANNUAL_TRAIN_END, presets.ANNUAL_HORIZON
    )


def _annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_table(SurveyInputs.from_folder(spark, data_dir).core())


def backtest_rows(table: DataFrame) -> DataFrame:
    """Backtest years with actual, forecast, absolute error, method and their mean absolute error."""
    rows = table.where(F.col("kind") == "backtest")
    rows = rows.select("YEAR", "actual", "forecast", F.abs(F.col("actual") - F.col("forecast")).alias("abs_error"), "method")
    mae = rows.agg(F.avg("abs_error").alias("mae")).first()["mae"]
    return rows.select("*", F.lit(mae).cast("double").alias("mae"))


def forecast_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col("kind") == "forecast").select("YEAR", "forecast", "lower", "upper", "method", "p", "d", "q")


def annual_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_rows(_annual(spark, data_dir))


def annual_rate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the automatically ordered ARIMA on the national annual rate, trained through 2022."""
    return annual_backtest(spark, data_dir)


def annual_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """National annual employment rate for the three years after the last, with a 95% interval."""
    return forecast_rows(_annual(spark, data_dir))


def regional_annual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual employment rate of every region for the three years after its last, each from its own model.

    Also writes each region's backtest, trained through 2022 and tested on its later years.
    """
    core = SurveyInputs.from_folder(spark, data_dir).core()
    known = core.where("YEAR IS NOT NULL AND LABOUR_STATUS IS NOT NULL AND REGION_CODE IS NOT NULL")
    series = known.groupBy("REGION_CODE", "YEAR").agg((100.0 * F.avg(employed())).alias("rate"))
    table = fc.auto_arima_backtest_and_forecast(
        series, REGION, "YEAR", "rate", presets.ANNUAL_TRAIN_END, presets.ANNUAL_HORIZON
    )
    out = job_folder(spark, "regional_annual_forecast", data_dir)
    table = spark.read.parquet(write_table(table, f"{out}/models"))
    backtest = table.where("kind = 'backtest'").select(
        *REGION, "YEAR", "actual", "forecast", F.abs(F.col("actual") - F.col("forecast")).alias("abs_error"), "method"
    )
    write_table(backtest, f"{out}/backtest")
    return table.where("kind = 'forecast'").select(*REGION, "YEAR", "forecast", "lower", "upper", "method", "p", "d", "q")


# Reference SQL (DuckDB) of the calendar and persistence queries, over the raw tables.

_SERIES_SQL = (
    f"{CORE_CTE_SQL}, series AS (SELECT REGION_CODE, CAST(date_trunc('month', REF_DATE) AS DATE) AS month, "
    f"100.0 * SUM({EMPLOYED_SQL}) / COUNT(*) AS rate FROM core "
    "WHERE REF_DATE IS NOT NULL AND REGION_CODE IS NOT NULL GROUP BY ALL), "
    "calendar AS (SELECT REGION_CODE, CAST(s AS INTEGER) AS step, "
    "CAST(MAX(month) + to_months(CAST(s AS INTEGER)) AS DATE) AS month, arg_max(rate, month) AS last_rate "
    "FROM series, generate_series(1, 24) t(s) GROUP BY REGION_CODE, s)"
)

FORECAST_CALENDAR_SQL = f"WITH {_SERIES_SQL} SELECT REGION_CODE, step, month FROM calendar"

PERSISTENCE_FORECAST_SQL = (
    f"WITH {_SERIES_SQL} SELECT REGION_CODE, month, last_rate AS forecast, last_rate AS lower, "
    "last_rate AS upper, 'persistence' AS method FROM calendar"
)

PERSISTENCE_BACKTEST_MAE_SQL = (
    f"WITH {_SERIES_SQL}, origin AS (SELECT REGION_CODE, arg_max(rate, month) AS o FROM series "
    "WHERE month <= DATE '2023-12-01' GROUP BY REGION_CODE), "
    "held AS (SELECT REGION_CODE, rate FROM series WHERE year(month) = 2024) "
    "SELECT k.REGION_CODE, CAST(COUNT(h.rate) AS INTEGER) AS test_months, AVG(ABS(h.rate - o.o)) AS mae "
    "FROM (SELECT DISTINCT REGION_CODE FROM series) k LEFT JOIN held h USING (REGION_CODE) "
    "LEFT JOIN origin o USING (REGION_CODE) GROUP BY k.REGION_CODE"
)

GAP_FILLED_REGION_SERIES_SQL = (
    f"WITH {_SERIES_SQL}, spans AS (SELECT REGION_CODE, MIN(month) AS lo, MAX(month) AS hi FROM series GROUP BY 1), "
    "months AS (SELECT REGION_CODE, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), "
    "INTERVAL 1 MONTH)) AS DATE) AS month FROM spans) "
    "SELECT m.REGION_CODE, m.month, s.rate IS NOT NULL AS observed, "
    "last_value(s.rate IGNORE NULLS) OVER (PARTITION BY m.REGION_CODE ORDER BY m.month "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate "
    "FROM months m LEFT JOIN series s USING (REGION_CODE, month)"
)
