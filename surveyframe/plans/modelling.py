"""Models of outcome status, weekly pay and employment, with their preparation and diagnostics.

Each model follows the same recipe: choose the rows, split by year, learn the
feature preparation on all training rows, cap the rows of the fit by seeded
hash where the study does, fit with MLlib and score the test rows. The jobs
write predictions once and derive every metric table from that written copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.operators import evaluate, models
from surveyframe.operators.features import FeatureSpec, fit_features
from surveyframe.plans.core import CORE_CTE_SQL, SurveyInputs, age_band, age_band_order, employed
from surveyframe.plans.evaluation import pay_rows, residual_sample
from surveyframe.sources.sinks import job_folder, write_table

KEEP = ["PERSON_ID", "YEAR"]


def _core(spark: SparkSession, data_dir: str) -> DataFrame:
    return SurveyInputs.from_folder(spark, data_dir).core()


# ---------------------------------------------------------------- preparation


def written_rows(rows: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """``rows`` cut to ``columns``, written once to ``path`` and read back.

    A model job splits, samples, fits and scores the same rows several times;
    reading this typed copy spares each of those passes the scan and
    harmonisation of the raw extracts, and a lost executor recomputes from it.
    """
    return rows.sparkSession.read.parquet(write_table(rows.select(*dict.fromkeys(columns)), path))


def outcome_rows(core: DataFrame) -> DataFrame:
    return core.where(F.col("OUTCOME_STATUS").isNotNull())


def written_outcome_rows(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Identifiers, features and target of all rows with an outcome status, written under ``out_dir``."""
    p = presets.OUTCOME_PRESET
    return written_rows(outcome_rows(_core(spark, data_dir)), [*KEEP, *p.numeric, *p.categorical, p.target], f"{out_dir}/model_rows")


def outcome_split(core: DataFrame) -> models.TimeSplit:
    return models.split_by_time(
        outcome_rows(core), "YEAR", presets.TRAIN_END_YEAR, presets.TEST_YEAR, presets.OUTCOME_PRESET.min_test_rows
    )


def time_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test row counts of the year split with the quantile fallback."""
    split = outcome_split(written_outcome_rows(spark, data_dir, job_folder(spark, "time_split_counts", data_dir)))

    def part(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("part"),
            F.count(F.lit(1)).alias("rows"),
            F.min("YEAR").alias("min_year"),
            F.max("YEAR").alias("max_year"),
            F.lit(split.cut).alias("cut"),
        )

    return part("train", split.train).unionByName(part("test", split.test))


def _outcome_training_spec(core: DataFrame) -> tuple[FeatureSpec, DataFrame]:
    p = presets.OUTCOME_PRESET
    train = outcome_rows(core).where(F.col("YEAR") <= presets.TRAIN_END_YEAR)
    return fit_features(train, p.numeric, p.categorical), train


def _number_text(x: float | None) -> str | None:
    if x is None:
        return None
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def training_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of the numeric features and modes of the categorical ones, as text."""
    spec, _ = _outcome_training_spec(written_outcome_rows(spark, data_dir, job_folder(spark, "training_fill_values", data_dir)))
    rows = [(c, "median", _number_text(spec.medians[c])) for c in spec.numeric]
    rows += [(c, "mode", spec.modes[c]) for c in spec.categorical]
    return spark.createDataFrame(rows, "feature string, kind string, fill string")


def standardisation_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population sd of the median-imputed numeric features on training rows."""
    spec, _ = _outcome_training_spec(written_outcome_rows(spark, data_dir, job_folder(spark, "standardisation_parameters", data_dir)))
    rows = [
        (c, spec.rows, spec.means[c], spec.sds[c], spec.sds[c] is not None and spec.sds[c] == 0)
        for c in spec.numeric
    ]
    return spark.createDataFrame(rows, "feature string, rows bigint, mean double, sd double, constant boolean")


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training indicator columns per categorical feature, and the 2024 rows falling outside them."""
    core = written_outcome_rows(spark, data_dir, job_folder(spark, "one_hot_vocabulary", data_dir))
    spec, _ = _outcome_training_spec(core)
    test = outcome_rows(core).where(F.col("YEAR") == presets.TEST_YEAR)
    unseen = {}
    if spec.categorical:
        aggs = []
        for c in spec.categorical:
            value = F.coalesce(F.col(c).cast("string"), F.lit(spec.modes[c]).cast("string"))
            known = [v for v, _ in spec.vocabulary[c]]
            aggs.append(F.count_if(~value.isin(known) | value.isNull()).alias(c))
        first = test.agg(*aggs).first()
        unseen = {c: int(first[c]) for c in spec.categorical}
    rows = [
        (c, v, f"{c}_{v}", slot, n, unseen[c])
        for c in spec.categorical
        for slot, (v, n) in enumerate(spec.vocabulary[c])
    ]
    return spark.createDataFrame(
        rows, "feature string, value string, indicator string, slot int, train_rows bigint, unseen_test_rows bigint"
    )


# ---------------------------------------------------------------- outcome status


def fit_outcome_model(split: models.TimeSplit, kind: str) -> models.FittedModel:
    p = presets.OUTCOME_PRESET
    cap = p.linear_row_cap if kind == "logistic" else p.forest.row_cap
    return models.fit_classifier(
        split.train,
        p.target,
        p.numeric,
        p.categorical,
        kind,
        num_trees=p.forest.num_trees,
        max_depth=p.forest.max_depth,
        min_leaf=p.forest.min_leaf,
        subset="sqrt",
        c=1.0,
        max_iter=400,
        seed=presets.SEED,
        cap=cap,
    )


def outcome_predictions(split: models.TimeSplit, kind: str) -> tuple[DataFrame, int]:
    fitted = fit_outcome_model(split, kind)
    test = split.test.withColumn("label", F.col("OUTCOME_STATUS"))
    scored = models.score_classifier(fitted, test, KEEP + ["label"])
    return scored.select(*KEEP, "label", "prediction", "probability"), fitted.train_rows


def logistic_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression of outcome status, scored on the test year."""
    return outcome_predictions(outcome_split(_core(spark, data_dir)), "logistic")[0]


def forest_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest classifier of outcome status, scored on the test year."""
    return outcome_predictions(outcome_split(_core(spark, data_dir)), "forest")[0]


OUTCOME_MODELS = (("logistic", "logistic"), ("random_forest", "forest"))


def outcome_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Fit both outcome models, write their test predictions, confusion matrices and metrics."""
    split = outcome_split(written_outcome_rows(spark, data_dir, out_dir))
    paths: dict[str, str] = {}
    train_rows = {}
    for name, kind in OUTCOME_MODELS:
        scored, n = outcome_predictions(split, kind)
        train_rows[name] = n
        paths[f"predictions_{name}"] = write_table(scored.withColumn("model", F.lit(name)), f"{out_dir}/predictions_{name}")
    preds = spark.read.parquet(*[paths[f"predictions_{n}"] for n, _ in OUTCOME_MODELS])
    conf = evaluate.confusion_matrix(preds, "label", "prediction", ["model"]).select("model", "label", "prediction", "rows")
    paths["confusion"] = write_table(conf, f"{out_dir}/confusion")
    counts = spark.read.parquet(paths["confusion"])
    per = evaluate.class_scores(evaluate.per_class_counts(counts, "label", "prediction", ["model"]))
    metrics = per.groupBy("model").agg(
        F.sum("support").cast("bigint").alias("test_rows"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
    )
    trained = spark.createDataFrame(list(train_rows.items()), "model string, train_rows bigint")
    metrics = metrics.join(trained, "model")
    best = evaluate.best_model(metrics, "macro_f1", True, "random_forest")
    table = best.select("model", "train_rows", "test_rows", "accuracy", "macro_f1", "is_best")
    paths["metrics"] = write_table(table, f"{out_dir}/metrics")
    paths["class_report"] = write_table(evaluate.report_from_scores(per, ["model"]), f"{out_dir}/class_report")
    return paths


def outcome_status_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic and forest classifiers of outcome status: test metrics and the better model."""
    paths = outcome_job(spark, data_dir, job_folder(spark, "outcome_status_models", data_dir))
    return spark.read.parquet(paths["metrics"])


def outcome_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by actual and predicted outcome status for each outcome model on test rows."""
    paths = outcome_job(spark, data_dir, job_folder(spark, "outcome_confusion_matrix", data_dir))
    return spark.read.parquet(paths["confusion"])


def outcome_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of both outcome models on test rows.

    Macro F1 alone hides which outcome codes a model misses; this lists every
    class seen as actual or predicted, then the macro and weighted means.
    """
    paths = outcome_job(spark, data_dir, job_folder(spark, "outcome_class_report", data_dir))
    return spark.read.parquet(paths["class_report"]).select("model", "class", "precision", "recall", "f1", "support")


# ---------------------------------------------------------------- weekly pay


def pay_split(core: DataFrame, preset: presets.ModelPreset) -> models.TimeSplit:
    return split_pay_rows(pay_rows(core), preset)


def split_pay_rows(rows: DataFrame, preset: presets.ModelPreset) -> models.TimeSplit:
    """Year split of rows already trimmed by :func:`pay_rows`."""
    return models.split_by_time(rows, "YEAR", presets.TRAIN_END_YEAR, presets.TEST_YEAR, preset.min_test_rows)


def pay_predictions(
    split: models.TimeSplit, preset: presets.ModelPreset, kind: str, extra: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    cap = preset.forest.row_cap if kind == "forest" else preset.linear_row_cap
    fitted = models.fit_regressor(
        split.train,
        preset.target,
        preset.numeric,
        preset.categorical,
        kind,
        alpha=1.0,
        num_trees=preset.forest.num_trees,
        max_depth=preset.forest.max_depth,
        min_leaf=preset.forest.min_leaf,
        seed=presets.SEED,
        cap=cap,
    )
    test = split.test.withColumn("actual", F.col(preset.target))
    scored = models.score_regressor(fitted, test, [*KEEP, *extra, "actual"])
    return scored.select(*KEEP, *extra, "actual", "prediction"), fitted.train_rows


def ridge_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of weekly pay on the study's features, scored on the test year."""
    split = pay_split(_core(spark, data_dir), presets.PAY_PRESET)
    return pay_predictions(split, presets.PAY_PRESET, "ridge")[0]


def forest_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest regression of weekly pay, scored on the test year."""
    split = pay_split(_core(spark, data_dir), presets.PAY_PRESET)
    return pay_predictions(split, presets.PAY_PRESET, "forest")[0]


PAY_MODELS = (("ridge", "ridge"), ("random_forest", "forest"))


def pay_job(spark: SparkSession, data_dir: str, out_dir: str, preset: presets.ModelPreset = presets.PAY_COMPARISON_PRESET) -> dict[str, str]:
    """Fit ridge and forest pay models, write predictions, metrics and a residual sample of the better one."""
    columns = [*KEEP, "AGE", *preset.numeric, *preset.categorical, preset.target]
    split = split_pay_rows(written_rows(pay_rows(_core(spark, data_dir)), columns, f"{out_dir}/model_rows"), preset)
    paths: dict[str, str] = {}
    train_rows = {}
    for name, kind in PAY_MODELS:
        scored, n = pay_predictions(split, preset, kind, extra=["AGE"])
        train_rows[name] = n
        paths[f"predictions_{name}"] = write_table(scored.withColumn("model", F.lit(name)), f"{out_dir}/predictions_{name}")
    preds = spark.read.parquet(*[paths[f"predictions_{n}"] for n, _ in PAY_MODELS])
    metrics = evaluate.regression_metrics(preds, group=["model"])
    trained = spark.createDataFrame(list(train_rows.items()), "model string, train_rows bigint")
    best = evaluate.best_model(metrics.join(trained, "model"), "rmse", False, "random_forest")
    table = best.select("model", "train_rows", "test_rows", "mae", "rmse", "r2", "is_best")
    paths["metrics"] = write_table(table, f"{out_dir}/metrics")
    winner = spark.read.parquet(paths["metrics"]).where("is_best").first()["model"]
    winner_rows = spark.read.parquet(paths[f"predictions_{winner}"]).drop("model")
    sample = residual_sample(winner_rows.drop("AGE"), presets.RESIDUAL_SAMPLE)
    paths["residual_sample"] = write_table(sample, f"{out_dir}/residual_sample")
    paths["residuals_by_band"] = write_table(
        residuals_by_band(winner_rows).select(F.lit(winner).alias("model"), "*"), f"{out_dir}/residuals_by_band"
    )
    return paths


def residuals_by_band(scored: DataFrame) -> DataFrame:
    """Residual (predicted minus actual) statistics per year and right-closed age band.

    One partial aggregate over the scored rows; a band with a single row has a
    NULL spread. Rows whose age falls in no band form their own NULL band.
    """
    residual = F.col("prediction") - F.col("actual")
    return scored.groupBy("YEAR", age_band().alias("band"), age_band_order().alias("band_order")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(residual).alias("mean_residual"),
        F.stddev_samp(residual).alias("sd_residual"),
        F.avg(F.abs(residual)).alias("mae"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )


def weekly_pay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge and forest regressions of weekly pay: test errors and the better model."""
    paths = pay_job(spark, data_dir, job_folder(spark, "weekly_pay_models", data_dir))
    return spark.read.parquet(paths["metrics"])


def pay_residuals_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias and spread of the better pay model's test residuals per age band and year.

    A single error figure hides whether the model over-predicts the young and
    under-predicts the old; the per-band mean residual shows that bias.
    """
    paths = pay_job(spark, data_dir, job_folder(spark, "pay_residuals_by_band", data_dir))
    return spark.read.parquet(paths["residuals_by_band"])


def best_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The better model per task: highest macro F1 for outcome, lowest RMSE for pay, forest on ties."""
    outcome = outcome_status_models(spark, data_dir).where("is_best").select(
        F.lit("outcome").alias("task"), "model", F.lit("macro_f1").alias("metric"), F.col("macro_f1").alias("value")
    )
    pay = weekly_pay_models(spark, data_dir).where("is_best").select(
        F.lit("pay").alias("task"), "model", F.lit("rmse").alias("metric"), F.col("rmse").alias("value")
    )
    return outcome.unionByName(pay)


# ---------------------------------------------------------------- employment


def employment_rows(core: DataFrame) -> DataFrame:
    return core.where(F.col("AGE").isNotNull() & F.col("YEAR").isNotNull()).withColumn("employed", employed())


def fit_employment(core: DataFrame) -> models.FittedModel:
    p = presets.EMPLOYMENT_PRESET
    rows = employment_rows(core)
    return models.fit_classifier(
        rows.where(F.col("YEAR") <= presets.EMPLOYMENT_TRAIN_END),
        "employed",
        p.numeric,
        p.categorical,
        "forest",
        num_trees=p.forest.num_trees,
        max_depth=p.forest.max_depth,
        min_leaf=p.forest.min_leaf,
        subset="sqrt",
        seed=presets.SEED,
        cap=p.forest.row_cap,
    )


def employment_scores(core: DataFrame, fitted: models.FittedModel) -> DataFrame:
    rows = employment_rows(core)
    scored = models.score_classifier(fitted, rows, KEEP + ["AGE", "employed"])
    positive = fitted.labels.index("1") + 1 if "1" in fitted.labels else None
    prob = F.element_at("probabilities", positive) if positive else F.lit(0.0)
    return scored.select(
        *KEEP,
        "AGE",
        F.col("employed").cast("int").alias("label"),
        prob.alias("probability"),
        F.when(prob >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        (F.col("YEAR") > presets.EMPLOYMENT_TRAIN_END).alias("is_test"),
    )


def employment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary forest of employment trained to 2022 and scored on every row."""
    p = presets.EMPLOYMENT_PRESET
    columns = [*KEEP, *p.numeric, *p.categorical, "LABOUR_STATUS"]
    core = written_rows(_core(spark, data_dir), columns, f"{job_folder(spark, 'employment_classifier', data_dir)}/model_rows")
    return employment_scores(core, fit_employment(core))


def importances(fitted: models.FittedModel) -> list[tuple[str, str, float]]:
    return models.feature_importance(fitted)


def forest_feature_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The 20 most important encoded features of the employment forest."""
    imp = importances(fit_employment(_core(spark, data_dir)))
    ranked = sorted(imp, key=lambda t: (-t[2], t[0]))[:top]
    rows = [(i, n, s, v) for i, (n, s, v) in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, "rank int, feature string, source string, importance double")


def importance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment forest importance summed back to each source column, ascending."""
    imp = importances(fit_employment(_core(spark, data_dir)))
    totals: dict[str, float] = {}
    for _, source, v in imp:
        totals[source] = totals.get(source, 0.0) + v
    rows = [(s, presets.SOURCE_LABELS.get(s, s), v) for s, v in sorted(totals.items(), key=lambda kv: (kv[1], kv[0]))]
    return spark.createDataFrame(rows, "source string, label string, importance double")


# ---------------------------------------------------------------- comparison


def suitability(r2: float | None) -> str:
    """What a pay model gains over predicting the mean pay of the test rows for everyone."""
    if r2 is None:
        return "not comparable with a constant prediction"
    side = "below" if r2 > 0 else "above"
    return f"squared error {abs(r2):.1%} {side} that of a constant prediction"


def comparison(spark: SparkSession, arima_mae: float | None, pay_scored: dict[str, DataFrame]) -> DataFrame:
    """The comparison table from the annual backtest MAE and the scored test rows of each pay model."""
    fit = "no held-out years" if arima_mae is None else f"off by {arima_mae:.2f} on average in held-out years"
    rows = [("ARIMA", "employment rate", arima_mae, None, None, fit)]
    for label in ("Ridge", "Random Forest"):
        m = evaluate.regression_metrics(pay_scored[label]).first()
        rows.append((label, "weekly pay", m["mae"], m["rmse"], m["r2"], suitability(m["r2"])))
    return spark.createDataFrame(rows, "model string, target string, mae double, rmse double, r2 double, suitability string")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fitted model across forecasting and pay regression, with the metrics that apply."""
    from surveyframe.plans.forecasting import annual_table, backtest_rows

    core = _core(spark, data_dir)
    backtest = backtest_rows(annual_table(core)).select("mae").first()
    split = pay_split(core, presets.PAY_PRESET)
    scored = {label: pay_predictions(split, presets.PAY_PRESET, kind)[0] for label, kind in (("Ridge", "ridge"), ("Random Forest", "forest"))}
    return comparison(spark, backtest["mae"] if backtest else None, scored)


# Reference SQL (DuckDB) of the split and preparation queries, over the raw tables.

_OUTCOME_ROWS_SQL = f"{CORE_CTE_SQL}, outcome AS (SELECT * FROM core WHERE OUTCOME_STATUS IS NOT NULL)"

TIME_SPLIT_COUNTS_SQL = (
    f"WITH {_OUTCOME_ROWS_SQL}, rule AS (SELECT COUNT(*) FILTER (WHERE YEAR = 2024) >= 1 AS fixed, "
    "CASE WHEN COUNT(*) FILTER (WHERE YEAR = 2024) >= 1 THEN 2023.0 ELSE quantile_cont(YEAR, 0.8) END AS cut "
    "FROM outcome), parts AS (SELECT CASE WHEN YEAR <= cut THEN 'train' "
    "WHEN (fixed AND YEAR = 2024) OR (NOT fixed AND YEAR > cut) THEN 'test' END AS part, YEAR, cut "
    "FROM outcome, rule) "
    "SELECT part, COUNT(*) AS rows, MIN(YEAR) AS min_year, MAX(YEAR) AS max_year, ANY_VALUE(cut) AS cut "
    "FROM parts WHERE part IS NOT NULL GROUP BY part"
)

_TRAIN_SQL = f"{_OUTCOME_ROWS_SQL}, train AS (SELECT * FROM outcome WHERE YEAR <= 2023)"


def _standardise_sql(column: str) -> str:
    filled = f"coalesce({column}, (SELECT quantile_cont({column}, 0.5) FROM train))"
    return (
        f"SELECT '{column}' AS feature, COUNT(*) AS rows, AVG({filled}) AS mean, STDDEV_POP({filled}) AS sd, "
        f"STDDEV_POP({filled}) = 0 AS constant FROM train"
    )


STANDARDISATION_PARAMETERS_SQL = f"WITH {_TRAIN_SQL} " + " UNION ALL ".join(
    _standardise_sql(c) for c in presets.OUTCOME_PRESET.numeric
)


def _median_text_sql(column: str) -> str:
    m = f"quantile_cont({column}, 0.5)"
    return (
        f"SELECT '{column}' AS feature, 'median' AS kind, CASE WHEN {m} = floor({m}) "
        f"THEN CAST(CAST({m} AS BIGINT) AS VARCHAR) ELSE CAST({m} AS VARCHAR) END AS fill FROM train"
    )


def _mode_sql(column: str) -> str:
    return (
        f"SELECT '{column}' AS feature, 'mode' AS kind, (SELECT {column} FROM train WHERE {column} IS NOT NULL "
        f"GROUP BY {column} ORDER BY COUNT(*) DESC, {column} LIMIT 1) AS fill"
    )


TRAINING_FILL_VALUES_SQL = f"WITH {_TRAIN_SQL} " + " UNION ALL ".join(
    [_median_text_sql(c) for c in presets.OUTCOME_PRESET.numeric]
    + [_mode_sql(c) for c in presets.OUTCOME_PRESET.categorical]
)


def _vocabulary_sql(column: str) -> str:
    mode = (
        f"(SELECT {column} FROM train WHERE {column} IS NOT NULL GROUP BY {column} "
        f"ORDER BY COUNT(*) DESC, {column} LIMIT 1)"
    )
    return (
        f"SELECT '{column}' AS feature, value, '{column}_' || value AS indicator, "
        "CAST(ROW_NUMBER() OVER (ORDER BY value) - 1 AS INTEGER) AS slot, train_rows, "
        f"(SELECT COUNT(*) FROM outcome WHERE YEAR = 2024 AND coalesce({column}, {mode}) NOT IN "
        f"(SELECT DISTINCT coalesce({column}, {mode}) FROM train)) AS unseen_test_rows "
        f"FROM (SELECT coalesce({column}, {mode}) AS value, COUNT(*) AS train_rows FROM train GROUP BY 1)"
    )


ONE_HOT_VOCABULARY_SQL = f"WITH {_TRAIN_SQL} " + " UNION ALL ".join(
    f"SELECT * FROM ({_vocabulary_sql(c)})" for c in presets.OUTCOME_PRESET.categorical
)
