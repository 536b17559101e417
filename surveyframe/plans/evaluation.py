"""Deterministic baselines and their evaluation.

The baselines are fitted by grouping: the employment score of a row is the
training employment rate of its age band, and the pay prediction the training
mean pay of its band. Because they need no random stream, they pin down every
evaluation operator exactly, the same operators that score the fitted models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.operators import evaluate, stats
from surveyframe.operators.sampling import hashed_sample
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

SCORE_TRAIN_END = 2022
SCORE_TEST_START = 2023


def _core(spark: SparkSession, data_dir: str) -> DataFrame:
    return SurveyInputs.from_folder(spark, data_dir).core()


def band_mean_fit(train: DataFrame, target: str) -> tuple[DataFrame, float | None]:
    """Training mean of ``target`` per age band (``_band`` key, 0 for no band) and overall.

    The per-band table has at most one row per band, so it is broadcast.
    """
    by_band = train.groupBy("_band").agg(F.avg(target).alias("_band_mean"))
    overall = train.agg(F.avg(target).alias("m")).first()["m"]
    return by_band, overall


def _with_band(df: DataFrame) -> DataFrame:
    return df.withColumn("band", age_band()).withColumn("_band", F.coalesce(age_band_order(), F.lit(0)))


def employment_scores(core: DataFrame) -> DataFrame:
    """Band-rate employment scores of every core row with age and year."""
    rows = _with_band(core.where(F.col("AGE").isNotNull() & F.col("YEAR").isNotNull())).withColumn(
        "label", employed()
    )
    by_band, overall = band_mean_fit(rows.where(F.col("YEAR") <= SCORE_TRAIN_END), "label")
    prob = F.coalesce(F.col("_band_mean"), F.lit(overall).cast("double"))
    return rows.join(F.broadcast(by_band), "_band", "left").select(
        "PERSON_ID",
        "YEAR",
        "band",
        F.col("label").cast("int").alias("label"),
        prob.alias("probability"),
        F.when(prob >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        (F.col("YEAR") >= SCORE_TEST_START).alias("is_test"),
    )


def baseline_employment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment score of every row from the training employment rate of its age band."""
    return employment_scores(_core(spark, data_dir))


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_scores(_core(spark, data_dir)).where(F.col("is_test"))


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the baseline scores on test rows, zero cells included."""
    return evaluate.confusion_matrix(_test_scores(spark, data_dir))


def baseline_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, positive-class F1 and macro F1 of the baseline on test rows."""
    return evaluate.classification_metrics(_test_scores(spark, data_dir), positive=1, classes=(0, 1))


def baseline_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    return evaluate.class_report(_test_scores(spark, data_dir), classes=(0, 1))


def baseline_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the baseline scores on test rows at every distinct threshold."""
    return evaluate.roc_curve(_test_scores(spark, data_dir))


def baseline_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the baseline ROC curve on test rows."""
    return evaluate.roc_auc(_test_scores(spark, data_dir))


def calibration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against mean predicted employment rate per year, all rows."""
    cal = evaluate.calibration_by(employment_scores(_core(spark, data_dir)), ["YEAR"])
    return cal.select("YEAR", "rows", "actual_rate", "predicted_rate", (F.col("predicted_rate") - F.col("actual_rate")).alias("gap"))


def calibration_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against mean predicted employment rate per age band, in band order."""
    scores = employment_scores(_core(spark, data_dir)).where(F.col("band").isNotNull())
    scores = scores.withColumn("band_order", age_band_order_of_label())
    return evaluate.calibration_by(scores, ["band", "band_order"]).select(
        "band", F.col("band_order").cast("int").alias("band_order"), "rows", "actual_rate", "predicted_rate"
    )


def age_band_order_of_label():
    """Band position from its label."""
    expr = None
    for i, label in enumerate(presets.AGE_LABELS, start=1):
        cond = F.col("band") == label
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def error_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of rows misclassified by the baseline per year, all rows."""
    return evaluate.error_rate_by(employment_scores(_core(spark, data_dir)), ["YEAR"])


def pay_rows(core: DataFrame) -> DataFrame:
    """Rows with weekly pay between its 1st and 99th percentiles inclusive."""
    pay = core.where(F.col("GROSS_WEEKLY_PAY").isNotNull())
    return stats.trim_by_quantile(pay, "GROSS_WEEKLY_PAY", lower=0.01, upper=0.99)


def band_mean_pay(core: DataFrame) -> DataFrame:
    """Test rows with the 'mean' and 'band_mean' pay predictions of the training years."""
    rows = _with_band(pay_rows(core))
    train = rows.where(F.col("YEAR") <= presets.TRAIN_END_YEAR)
    test = rows.where(F.col("YEAR") == presets.TEST_YEAR)
    by_band, overall = band_mean_fit(train, "GROSS_WEEKLY_PAY")
    mean = F.lit(overall).cast("double")
    return test.join(F.broadcast(by_band), "_band", "left").select(
        "PERSON_ID",
        "YEAR",
        F.col("GROSS_WEEKLY_PAY").alias("actual"),
        mean.alias("mean_prediction"),
        F.coalesce(F.col("_band_mean"), mean).alias("band_prediction"),
    )


def baseline_pay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R² of the training mean and the training band mean on test rows."""
    scored = band_mean_pay(_core(spark, data_dir))
    long = scored.select(
        "actual",
        F.inline(
            F.array(
                F.struct(F.lit("mean").alias("model"), F.col("mean_prediction").alias("prediction")),
                F.struct(F.lit("band_mean").alias("model"), F.col("band_prediction").alias("prediction")),
            )
        ),
    )
    return evaluate.regression_metrics(long, group=["model"]).select("model", "test_rows", "mae", "rmse", "r2")


def residual_sample(scored: DataFrame, n: int, seed: int = presets.SEED) -> DataFrame:
    """Hash-sampled actual and predicted values, residual = predicted - actual, with the joint range."""
    sample = hashed_sample(scored, n, ["PERSON_ID", "YEAR"], seed=seed).cache()
    rng = sample.agg(
        F.least(F.min("actual"), F.min("prediction")).alias("lo"),
        F.greatest(F.max("actual"), F.max("prediction")).alias("hi"),
    ).first()
    return sample.select(
        "PERSON_ID",
        "YEAR",
        "actual",
        "prediction",
        (F.col("prediction") - F.col("actual")).alias("residual"),
        F.lit(rng["lo"]).cast("double").alias("axis_min"),
        F.lit(rng["hi"]).cast("double").alias("axis_max"),
    )


def pay_residual_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six thousand hash-sampled test rows of the band-mean pay baseline with residuals."""
    scored = band_mean_pay(_core(spark, data_dir)).select(
        "PERSON_ID", "YEAR", "actual", F.col("band_prediction").alias("prediction")
    )
    return residual_sample(scored, presets.RESIDUAL_SAMPLE)


# Reference SQL (DuckDB) of the baseline queries, over the raw tables.

BASELINE_SCORES_CTE_SQL = (
    f"{CORE_CTE_SQL}, scored_rows AS (SELECT PERSON_ID, YEAR, {AGE_BAND_SQL} AS band, "
    f"coalesce({AGE_BAND_ORDER_SQL}, 0) AS band_key, {EMPLOYED_SQL} AS label FROM core "
    "WHERE AGE IS NOT NULL AND YEAR IS NOT NULL), "
    "band_fit AS (SELECT band_key, AVG(label) AS m FROM scored_rows WHERE YEAR <= 2022 GROUP BY band_key), "
    "scores AS (SELECT r.PERSON_ID, r.YEAR, r.band, CAST(r.label AS INTEGER) AS label, "
    "coalesce(f.m, (SELECT AVG(label) FROM scored_rows WHERE YEAR <= 2022)) AS probability, "
    "CAST(CASE WHEN coalesce(f.m, (SELECT AVG(label) FROM scored_rows WHERE YEAR <= 2022)) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) "
    "AS prediction, r.YEAR >= 2023 AS is_test FROM scored_rows r LEFT JOIN band_fit f USING (band_key)), "
    "test AS (SELECT * FROM scores WHERE is_test)"
)

BASELINE_EMPLOYMENT_SCORES_SQL = (
    f"WITH {BASELINE_SCORES_CTE_SQL} SELECT PERSON_ID, YEAR, band, label, probability, prediction, is_test FROM scores"
)

BASELINE_CONFUSION_MATRIX_SQL = (
    f"WITH {BASELINE_SCORES_CTE_SQL}, classes AS (SELECT label AS c FROM test UNION SELECT prediction FROM test), "
    "counts AS (SELECT label, prediction, COUNT(*) AS n FROM test GROUP BY ALL) "
    "SELECT a.c AS label, b.c AS prediction, CAST(coalesce(n, 0) AS BIGINT) AS rows "
    "FROM classes a CROSS JOIN classes b LEFT JOIN counts ON counts.label = a.c AND counts.prediction = b.c"
)

_PER_CLASS_SQL = (
    "classes AS (SELECT label AS c FROM test UNION SELECT prediction FROM test), "
    "per AS (SELECT c, COUNT(*) FILTER (WHERE label = c AND prediction = c) AS tp, "
    "COUNT(*) FILTER (WHERE label <> c AND prediction = c) AS fp, "
    "COUNT(*) FILTER (WHERE label = c AND prediction <> c) AS fn, "
    "COUNT(*) FILTER (WHERE label = c) AS support FROM classes, test GROUP BY c), "
    "scored AS (SELECT c, support, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall, "
    "CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM per)"
)

BASELINE_CLASSIFICATION_METRICS_SQL = (
    f"WITH {BASELINE_SCORES_CTE_SQL}, {_PER_CLASS_SQL} "
    "SELECT (SELECT COUNT(*) FROM test) AS rows, "
    "(SELECT AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM test) AS accuracy, "
    "coalesce((SELECT f1 FROM scored WHERE c = 1), 0.0) AS f1_positive, "
    "(SELECT AVG(f1) FROM scored) AS macro_f1"
)

BASELINE_CLASS_REPORT_SQL = (
    f"WITH {BASELINE_SCORES_CTE_SQL}, {_PER_CLASS_SQL} "
    "SELECT CAST(c AS VARCHAR) AS class, precision, recall, f1, support FROM scored UNION ALL "
    "SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), SUM(support) FROM scored UNION ALL "
    "SELECT 'weighted avg', SUM(precision * support) / SUM(support), SUM(recall * support) / SUM(support), "
    "SUM(f1 * support) / SUM(support), SUM(support) FROM scored"
)

BASELINE_ROC_AUC_SQL = (
    f"WITH {BASELINE_SCORES_CTE_SQL}, by_score AS (SELECT probability AS t, "
    "COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label <> 1) AS neg FROM test GROUP BY 1), "
    "cum AS (SELECT *, SUM(pos) OVER (ORDER BY t DESC) AS cp FROM by_score), "
    "tot AS (SELECT SUM(pos) AS p, SUM(neg) AS n FROM by_score) "
    "SELECT (SELECT COUNT(*) FROM test) AS rows, "
    "CASE WHEN (SELECT p FROM tot) > 0 AND (SELECT n FROM tot) > 0 THEN "
    "SUM(neg * (2 * cp - pos)) / (2.0 * (SELECT p FROM tot) * (SELECT n FROM tot)) END AS auc FROM cum"
)

BASELINE_ROC_CURVE_SQL = (
    f"WITH {BASELINE_SCORES_CTE_SQL}, by_score AS (SELECT probability AS t, "
    "COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label <> 1) AS neg FROM test GROUP BY 1), "
    "tot AS (SELECT SUM(pos) AS p, SUM(neg) AS n FROM by_score), "
    "cum AS (SELECT t, SUM(pos) OVER (ORDER BY t DESC) AS cp, SUM(neg) OVER (ORDER BY t DESC) AS cn, "
    "CAST(ROW_NUMBER() OVER (ORDER BY t DESC) AS INTEGER) AS step FROM by_score) "
    "SELECT 0 AS step, CAST(NULL AS DOUBLE) AS threshold, CASE WHEN n > 0 THEN 0.0 END AS fpr, "
    "CASE WHEN p > 0 THEN 0.0 END AS tpr FROM tot UNION ALL "
    "SELECT step, t, CASE WHEN n > 0 THEN cn / n END, CASE WHEN p > 0 THEN cp / p END FROM cum, tot"
)

CALIBRATION_BY_YEAR_SQL = (
    f"WITH {BASELINE_SCORES_CTE_SQL} SELECT YEAR, COUNT(*) AS rows, 100.0 * AVG(label) AS actual_rate, "
    "100.0 * AVG(probability) AS predicted_rate, 100.0 * AVG(probability) - 100.0 * AVG(label) AS gap "
    "FROM scores GROUP BY YEAR"
)

ERROR_RATE_BY_YEAR_SQL = (
    f"WITH {BASELINE_SCORES_CTE_SQL} SELECT YEAR, COUNT(*) AS rows, "
    "100.0 * AVG(CASE WHEN label <> prediction THEN 1 ELSE 0 END) AS error_pct FROM scores GROUP BY YEAR"
)

BASELINE_PAY_METRICS_SQL = (
    f"WITH {CORE_CTE_SQL}, pay AS (SELECT * FROM core WHERE GROSS_WEEKLY_PAY IS NOT NULL), "
    "bounds AS (SELECT quantile_cont(GROSS_WEEKLY_PAY, 0.01) AS lo, quantile_cont(GROSS_WEEKLY_PAY, 0.99) AS hi FROM pay), "
    f"kept AS (SELECT YEAR, GROSS_WEEKLY_PAY AS y, coalesce({AGE_BAND_ORDER_SQL}, 0) AS band_key FROM pay, bounds "
    "WHERE GROSS_WEEKLY_PAY >= lo AND GROSS_WEEKLY_PAY <= hi), "
    "fit AS (SELECT band_key, AVG(y) AS m FROM kept WHERE YEAR <= 2023 GROUP BY band_key), "
    "overall AS (SELECT AVG(y) AS m FROM kept WHERE YEAR <= 2023), "
    "test AS (SELECT k.y, o.m AS mean_pred, coalesce(f.m, o.m) AS band_pred FROM kept k "
    "LEFT JOIN fit f USING (band_key) CROSS JOIN overall o WHERE k.YEAR = 2024), "
    "long AS (SELECT 'mean' AS model, y, mean_pred AS p FROM test UNION ALL SELECT 'band_mean', y, band_pred FROM test) "
    "SELECT model, COUNT(*) AS test_rows, AVG(ABS(p - y)) AS mae, SQRT(AVG((p - y) * (p - y))) AS rmse, "
    "CASE WHEN VAR_POP(y) * COUNT(*) > 0 THEN 1 - SUM((p - y) * (p - y)) / (VAR_POP(y) * COUNT(*)) END AS r2 "
    "FROM long GROUP BY model"
)

CALIBRATION_BY_AGE_BAND_SQL = (
    f"WITH {BASELINE_SCORES_CTE_SQL} SELECT band, CAST(CASE band "
    + " ".join(f"WHEN '{label}' THEN {i}" for i, label in enumerate(presets.AGE_LABELS, start=1))
    + " END AS INTEGER) AS band_order, COUNT(*) AS rows, 100.0 * AVG(label) AS actual_rate, "
    "100.0 * AVG(probability) AS predicted_rate FROM scores WHERE band IS NOT NULL GROUP BY band"
)
