"""Whole studies: exploration, the annual study and the monthly study.

Each study harmonises the extracts once, writes the core table partitioned by
YEAR to its output folder and reads that copy back, so every later step reads
typed Parquet (with year pruning for the time splits) instead of re-parsing raw
text, and a lost executor recomputes from the written table rather than from
the raw extracts. Every result is written as its own table; the study returns
an index of them (name, path, rows).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.operators import evaluate, profile, stats
from surveyframe.plans import descriptive, evaluation, forecasting, modelling, segments
from surveyframe.plans.core import SurveyInputs, age_band
from surveyframe.sources.sinks import job_folder, write_table


class StudyWriter:
    """Writes named tables under one folder and keeps an index of them."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.written: list[tuple[str, str, str]] = []

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", **options) -> DataFrame:
        path = write_table(df, f"{self.out_dir}/{name}", fmt=fmt, **options)
        self.written.append((name, path, fmt))
        if fmt == "csv":
            return self.spark.read.option("header", True).csv(path)
        return self.spark.read.format(fmt).load(path)

    def index(self) -> DataFrame:
        rows = []
        for name, path, fmt in self.written:
            reader = self.spark.read.option("header", True) if fmt == "csv" else self.spark.read
            rows.append((name, path, reader.format(fmt).load(path).count()))
        return self.spark.createDataFrame(rows, "table string, path string, rows bigint")


def _written_core(inputs: SurveyInputs, writer: StudyWriter) -> DataFrame:
    spec = inputs.spec()
    core = writer.write("core", inputs.core(), partition_by=["YEAR"])
    return core.select(*spec.output_order)


def write_segments(writer: StudyWriter, core: DataFrame) -> segments.SegmentSample:
    """Write the segment of every core row and the segments' profile; returns the scaled rows for further tables."""
    everyone = segments.segment_sample(core, n=None)
    labelled = writer.write("kmeans_segments", segments.segments(everyone))
    writer.write("cluster_profile", segments.profile(labelled))
    return everyone


def explore(writer: StudyWriter, inputs: SurveyInputs, core: DataFrame) -> None:
    """Distributions, group composition, correlation, segments and the projection of the core table."""
    writer.write("column_missingness", profile.missingness(core).select("variable", "missing_pct", "rank"))
    writer.write("numeric_summary", stats.describe_numeric(core, presets.NUMERIC_SUMMARY_COLUMNS))
    writer.write("pay_tail_diagnostics", stats.tail_diagnostics(core, presets.PAY_TAIL_COLUMNS))
    writer.write("age_histogram", stats.histogram(core, "AGE", 40, F.avg("_v"), "mean_age"))
    writer.write("age_density_curve", stats.density_curve(core, "AGE", 200, 40))
    writer.write(
        "trimmed_pay_histogram",
        stats.histogram(descriptive.trimmed_pay(core), "GROSS_WEEKLY_PAY", 50, F.median("_v"), "median_pay"),
    )
    writer.write("pay_box_stats", stats.box_stats(descriptive.positive_pay_below_p99(core), "GROSS_WEEKLY_PAY"))
    writer.write("status_share_by_year", descriptive.status_shares(inputs, core))
    writer.write("top_outcome_share_by_year", descriptive.top_outcome_shares(core))
    writer.write("pay_correlation_matrix", stats.correlation_matrix(core, presets.CORRELATION_COLUMNS))
    everyone = write_segments(writer, core)
    writer.write("pca_projection", segments.projection(everyone))
    everyone.release()


def explore_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    writer = StudyWriter(spark, out_dir)
    inputs = SurveyInputs.from_folder(spark, data_dir)
    explore(writer, inputs, _written_core(inputs, writer))
    return writer.index()


def explore_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore the core table; writes each summary and returns the index of written tables."""
    return explore_job(spark, data_dir, job_folder(spark, "explore_core", data_dir))


def annual_study_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The annual study: core and missingness, status and regional summaries, segments,
    the annual ARIMA backtest and forecast, the pay models and their comparison."""
    writer = StudyWriter(spark, out_dir)
    inputs = SurveyInputs.from_folder(spark, data_dir)
    core = _written_core(inputs, writer)
    writer.write("column_missingness", profile.missingness(core).select("variable", "missing_pct", "rank"))
    writer.write("code_value_counts", profile.value_counts(core, presets.CODE_COLUMNS))
    writer.write("numeric_summary", stats.describe_numeric(core, presets.NUMERIC_SUMMARY_COLUMNS))
    writer.write("status_share_by_year", descriptive.status_shares(inputs, core))
    writer.write("employment_rate_by_region_year", descriptive.regional_rates(inputs, core))
    writer.write("region_year_rate_pivot", descriptive.rate_pivot(inputs, core))
    everyone = write_segments(writer, core)
    writer.write("elbow_curve", segments.elbow(everyone))
    everyone.release()
    annual = writer.write("annual_arima", forecasting.annual_table(core))
    backtest = writer.write("annual_rate_backtest", forecasting.backtest_rows(annual))
    writer.write("annual_rate_forecast", forecasting.forecast_rows(annual))
    split = modelling.pay_split(core, presets.PAY_PRESET)
    scored = {}
    for label, kind in (("Ridge", "ridge"), ("Random Forest", "forest")):
        preds, _ = modelling.pay_predictions(split, presets.PAY_PRESET, kind)
        scored[label] = writer.write(f"pay_predictions_{kind}", preds)
    forest_sample = evaluation.residual_sample(scored["Random Forest"], presets.RESIDUAL_SAMPLE)
    writer.write("forest_residual_sample", forest_sample)
    first = backtest.select("mae").first()
    writer.write("model_comparison", modelling.comparison(spark, first["mae"] if first else None, scored))
    writer.write(
        "model_comparison_csv", spark.read.parquet(f"{out_dir}/model_comparison"), fmt="csv", single_file=True
    )
    return writer.index()


def annual_employment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole annual study; returns the index of written tables."""
    return annual_study_job(spark, data_dir, job_folder(spark, "annual_employment_study", data_dir))


def monthly_study_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The monthly study: summaries, the national monthly forecast from eight candidates,
    and the employment classifier with its diagnostics."""
    writer = StudyWriter(spark, out_dir)
    inputs = SurveyInputs.from_folder(spark, data_dir)
    core = _written_core(inputs, writer)
    writer.write("column_coverage", profile.coverage(core, presets.COVERAGE_COLUMNS))
    writer.write("status_share_by_year", descriptive.status_shares(inputs, core))
    writer.write("region_year_rate_pivot", descriptive.rate_pivot(inputs, core))
    monthly = writer.write("monthly_employment_rate", descriptive.monthly_rates_from_raw(inputs))
    writer.write("national_monthly_forecast", forecasting.national_forecast(monthly.select("month", "rate")))
    writer.write("employment_class_balance", descriptive.class_balance(core))
    fitted = modelling.fit_employment(core)
    scores = writer.write("employment_scores", modelling.employment_scores(core, fitted))
    test = scores.where("is_test")
    writer.write("classification_metrics", evaluate.classification_metrics(test, positive=1, classes=(0, 1)))
    writer.write("class_report", evaluate.class_report(test, classes=(0, 1)))
    writer.write("confusion_matrix", evaluate.confusion_matrix(test))
    writer.write("roc_curve", evaluate.roc_curve(test))
    writer.write("roc_auc", evaluate.roc_auc(test))
    writer.write("calibration_by_year", evaluate.calibration_by(scores, ["YEAR"]))
    banded = scores.withColumn("band", age_band()).where(F.col("band").isNotNull())
    writer.write("calibration_by_age_band", evaluate.calibration_by(banded, ["band"]))
    writer.write("error_rate_by_year", evaluate.error_rate_by(scores, ["YEAR"]))
    imp = modelling.importances(fitted)
    ranked = sorted(imp, key=lambda t: (-t[2], t[0]))
    writer.write(
        "feature_importance",
        spark.createDataFrame(
            [(i, n, s, v) for i, (n, s, v) in enumerate(ranked, start=1)],
            "rank int, feature string, source string, importance double",
        ),
    )
    return writer.index()


def monthly_employment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole monthly study; returns the index of written tables."""
    return monthly_study_job(spark, data_dir, job_folder(spark, "monthly_employment_study", data_dir))


STUDIES: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "explore": explore_job,
    "annual": annual_study_job,
    "monthly": monthly_study_job,
}
