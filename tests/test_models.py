"""Model fits against closed forms and optimality conditions on small generated data."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.operators import models
from surveyframe.operators.features import fit_features
from surveyframe.plans import modelling


@pytest.fixture(scope="module")
def regression_frame(spark):
    rng = np.random.default_rng(3)
    n = 400
    x1, x2 = rng.normal(size=n), rng.normal(5, 2, size=n)
    cat = rng.choice(["a", "b", "c"], size=n)
    y = 3.0 * x1 - 0.5 * x2 + np.where(cat == "b", 2.0, 0.0) + rng.normal(scale=0.5, size=n)
    x1 = np.where(np.arange(n) % 37 == 0, np.nan, x1)  # a few gaps to impute
    rows = [
        (f"{i}", 2020, None if np.isnan(a) else float(a), float(b), str(c), float(t))
        for i, (a, b, c, t) in enumerate(zip(x1, x2, cat, y))
    ]
    return spark.createDataFrame(rows, "PERSON_ID string, YEAR int, x1 double, x2 double, c string, y double")


def _design(spec, pdf):
    cols = []
    for c in spec.numeric:
        v = pdf[c].fillna(spec.medians[c]).to_numpy(dtype=float)
        cols.append((v - spec.means[c]) / spec.sds[c])
    for c in spec.categorical:
        v = pdf[c].fillna(spec.modes[c])
        cols += [(v == value).to_numpy(dtype=float) for value, _ in spec.vocabulary[c]]
    return np.column_stack(cols)


def test_ridge_matches_closed_form(spark, regression_frame):
    fitted = models.fit_regressor(regression_frame, "y", ["x1", "x2"], ["c"], "ridge", alpha=1.0)
    pdf = regression_frame.toPandas()
    x, y = _design(fitted.spec, pdf), pdf["y"].to_numpy()
    xc, yc = x - x.mean(axis=0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(x.shape[1]), xc.T @ yc)
    want = y.mean() + (x - x.mean(axis=0)) @ beta
    got = models.score_regressor(fitted, regression_frame, ["PERSON_ID"]).toPandas()
    got = got.set_index("PERSON_ID").loc[pdf["PERSON_ID"], "prediction"].to_numpy()
    assert np.max(np.abs(got - want)) < 1e-6


def test_feature_statistics(spark, regression_frame):
    spec = fit_features(regression_frame, ["x1", "x2"], ["c"])
    pdf = regression_frame.toPandas()
    assert spec.medians["x1"] == pytest.approx(pdf["x1"].median())
    filled = pdf["x1"].fillna(pdf["x1"].median())
    assert spec.sds["x1"] == pytest.approx(filled.std(ddof=0))
    assert [v for v, _ in spec.vocabulary["c"]] == ["a", "b", "c"]


def test_logistic_gradient_vanishes(spark):
    rng = np.random.default_rng(5)
    n = 600
    x = rng.normal(size=(n, 2))
    logits = np.column_stack([np.zeros(n), 1.5 * x[:, 0], -x[:, 1] + 0.5])
    p = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    label = np.array([rng.choice(3, p=row) for row in p])
    rows = [(f"{i}", 2020, float(a), float(b), str(k)) for i, ((a, b), k) in enumerate(zip(x, label))]
    df = spark.createDataFrame(rows, "PERSON_ID string, YEAR int, a double, b double, k string")
    fitted = models.fit_classifier(df, "k", ["a", "b"], [], "logistic", c=1.0, max_iter=400)
    w = fitted.model.coefficientMatrix.toArray()
    b = fitted.model.interceptVector.toArray()
    pdf = df.toPandas()
    xs = _design(fitted.spec, pdf)
    y = np.eye(3)[[fitted.labels.index(v) for v in pdf["k"]]]
    z = xs @ w.T + b
    prob = np.exp(z - z.max(axis=1, keepdims=True))
    prob /= prob.sum(axis=1, keepdims=True)
    grad_w = (prob - y).T @ xs + w  # summed log loss plus ||w||^2 / (2C), C = 1
    assert np.max(np.abs(grad_w)) < 1e-2 * n ** 0.5


def test_forest_beats_constant(spark, regression_frame):
    fitted = models.fit_regressor(regression_frame, "y", ["x1", "x2"], ["c"], "forest", num_trees=20, max_depth=6, min_leaf=3)
    pdf = models.score_regressor(fitted, regression_frame.withColumnRenamed("y", "actual"), ["actual"]).toPandas()
    sse = ((pdf["prediction"] - pdf["actual"]) ** 2).sum()
    sst = ((pdf["actual"] - pdf["actual"].mean()) ** 2).sum()
    assert 1 - sse / sst > 0.5
    assert sum(v for _, _, v in models.feature_importance(fitted)) == pytest.approx(1.0)


@pytest.mark.parametrize("fit, label", [(models.fit_regressor, "y"), (models.fit_classifier, "c")])
def test_capped_fit_learns_features_on_all_rows(spark, regression_frame, fit, label):
    frame = regression_frame.selectExpr("*", "concat('v', PERSON_ID) AS code")
    fitted = fit(frame, label, ["x1", "x2"], ["code"], "forest", num_trees=2, max_depth=2, cap=50)
    assert fitted.train_rows == 50
    assert fitted.spec == fit_features(frame, ["x1", "x2"], ["code"])


def test_capped_plans_learn_features_on_all_rows(spark, monkeypatch):
    p = presets.OUTCOME_PRESET
    monkeypatch.setattr(presets, "OUTCOME_PRESET", replace(p, forest=replace(p.forest, num_trees=2, max_depth=2, row_cap=20)))
    columns = [F.lit(2020).alias("YEAR"), F.col("id").cast("string").alias("PERSON_ID"), (F.col("id") % 2).alias(p.target)]
    columns += [F.col("id").alias(c) for c in dict.fromkeys([*p.numeric, *p.categorical]) if c != "YEAR"]
    train = spark.range(60).select(*columns)
    fitted = modelling.fit_outcome_model(models.TimeSplit(train, train, 2020.0), "forest")
    assert (fitted.train_rows, fitted.spec.rows) == (20, 60)


def test_time_split_falls_back_to_quantile(spark):
    df = spark.createDataFrame([(y,) for y in [2019, 2019, 2020, 2021, 2022, 2023]], "YEAR int")
    split = models.split_by_time(df, "YEAR", 2023, 2024, min_test=1)
    assert split.cut == pytest.approx(2022.0)
    assert split.test.count() == 1 and split.train.count() == 5


def test_spread_sizes_partitions_by_rows(spark):
    from surveyframe.operators.models import spread

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(0, 1000, numPartitions=1)
    assert spread(one, 1000, rows_per_task=100).rdd.getNumPartitions() == min(cores, 10)
    many = spark.range(0, 1000, numPartitions=cores * 4)
    assert spread(many, 1000, rows_per_task=500).rdd.getNumPartitions() == min(cores, 2)
    assert spread(many, 1000, rows_per_task=500).count() == 1000
    assert spread(spark.range(0, 0, numPartitions=3), 0).rdd.getNumPartitions() == 1
