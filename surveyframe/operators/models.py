"""Time-based splits and MLlib models of pay, outcome status and employment.

Linear models and classifiers train through MLlib's distributed fitting on an
assembled feature vector (see :mod:`surveyframe.operators.features`), forests of
regression trees through :mod:`surveyframe.operators.forest`. Penalties are set so the
optimum matches the textbook objectives: ridge minimises
``||y - Xb||^2 + alpha ||b||^2`` and the logistic model the summed log loss
plus ``||b||^2 / (2C)``, both with a free intercept.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.operators.features import FeatureSpec, assemble, fit_features
from surveyframe.operators.forest import Forest, Settings, fit_forest, predictions
from surveyframe.operators.sampling import hashed_sample


@dataclass
class TimeSplit:
    train: DataFrame
    test: DataFrame
    cut: float


def split_by_time(
    df: DataFrame,
    year: str = "YEAR",
    train_end: int = 2023,
    test_year: int | None = 2024,
    min_test: int = 1,
    fallback_quantile: float = 0.8,
) -> TimeSplit:
    """Train on years up to ``train_end`` and test on ``test_year``.

    When the test part has fewer than ``min_test`` rows, cut instead at the
    ``fallback_quantile`` of the rows' years: train at or below, test above.
    No test rows even then is an error.
    """
    y = F.col(year)
    test_cond = (y == test_year) if test_year is not None else (y > train_end)
    stats = df.agg(
        F.count_if(test_cond).alias("n_test"),
        F.percentile(y.cast("double"), F.lit(fallback_quantile)).alias("q"),
    ).first()
    if stats["n_test"] >= min_test:
        return TimeSplit(df.where(y <= train_end), df.where(test_cond), float(train_end))
    cut = stats["q"]
    if cut is None:
        raise ValueError("no rows to split")
    test = df.where(y > cut)
    if test.limit(1).count() == 0:
        raise ValueError(f"the {fallback_quantile} year quantile {cut} leaves no test rows")
    return TimeSplit(df.where(y <= cut), test, float(cut))


def cap_rows(df: DataFrame, cap: int | None, ids: Sequence[str] = ("PERSON_ID", "YEAR"), seed: int = 42) -> DataFrame:
    """At most ``cap`` rows, chosen by seeded hash (all rows when ``cap`` is None)."""
    if cap is None:
        return df
    return hashed_sample(df, cap, list(ids), seed=seed).drop("sample_key")


@dataclass
class FittedModel:
    """A fitted model with the feature spec and label names it was trained with."""

    model: object
    spec: FeatureSpec
    labels: list[str] | None
    train_rows: int


# Rows per task of an iterative fit: every pass of a forest or a solver over a
# task costs a fixed overhead (for forests, one set of node histograms shuffled
# per task), so a bounded training sample is cut by its size, not by the
# number of cores a large cluster happens to have.
ROWS_PER_TASK = 5_000


def spread(df: DataFrame, rows: int, rows_per_task: int = ROWS_PER_TASK, merge: bool = True) -> DataFrame:
    """``df`` over ``ceil(rows / rows_per_task)`` partitions, at most one per core.

    A capped sample comes out of a top-k in a single partition; every pass of
    an iterative fit over it would then run in one task. Too many partitions
    are merged without a shuffle if ``merge`` is set, too few are split by one.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    want = max(1, min(cores, math.ceil(rows / rows_per_task)))
    have = df.rdd.getNumPartitions()
    if have < want:
        return df.repartition(want)
    if have > want and merge:
        return df.coalesce(want)
    return df


def _training_input(train: DataFrame, columns: Sequence[str], whole: bool) -> DataFrame:
    """Only the model's columns, persisted (memory, spilling to disk).

    The few partitions of a small table are split. Only those of a capped sample are
    also merged: a ``whole`` table keeps its partitions, as it may be of any size.
    """
    data = train.select(*dict.fromkeys(columns)).persist(StorageLevel.MEMORY_AND_DISK)
    sized = spread(data, data.count(), merge=not whole)
    if sized is data:
        return data
    sized = sized.persist(StorageLevel.MEMORY_AND_DISK)
    sized.count()
    data.unpersist()
    return sized


def _training_rows(
    train: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str], cap: int | None, ids: Sequence[str]
) -> tuple[DataFrame, FeatureSpec, int]:
    """Persisted rows to fit on, at most ``cap``, the features learned on all of ``train``, and the number of rows."""
    columns = [*numeric, *categorical, label]
    if cap is None:
        data = _training_input(train, columns, whole=True)
        spec = fit_features(data, numeric, categorical)
        return data, spec, spec.rows
    whole = train.select(*dict.fromkeys([*ids, *columns])).persist(StorageLevel.MEMORY_AND_DISK)
    spec = fit_features(whole, numeric, categorical)
    data = _training_input(cap_rows(whole, cap, ids), columns, whole=False)
    n = data.count()
    whole.unpersist()
    return data, spec, n


def _label_indexer(train: DataFrame, label: str) -> tuple[DataFrame, list[str]]:
    indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc").fit(train)
    return indexer.transform(train), list(indexer.labelsArray[0])


def fit_classifier(
    train: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    kind: str,
    *,
    num_trees: int = 100,
    max_depth: int = 5,
    min_leaf: int = 1,
    subset: str = "sqrt",
    c: float = 1.0,
    max_iter: int = 400,
    seed: int = 42,
    cap: int | None = None,
    ids: Sequence[str] = ("PERSON_ID", "YEAR"),
) -> FittedModel:
    """Multinomial logistic regression (``kind='logistic'``) or a Gini random forest (``'forest'``).

    The training rows are persisted while the feature statistics, the label
    index and the model are fitted, so their lineage is evaluated once. With a
    ``cap``, the model is fitted on that many rows, chosen by seeded hash of
    ``ids``; the feature statistics always cover all training rows.
    """
    train, spec, n = _training_rows(train, label, numeric, categorical, cap, ids)
    indexed, labels = _label_indexer(train.select(*numeric, *categorical, F.col(label).cast("string").alias(label)), label)
    data = assemble(indexed, spec, keep=["_label"])
    if kind == "logistic":
        est = LogisticRegression(
            featuresCol="features",
            labelCol="_label",
            family="multinomial",
            maxIter=max_iter,
            regParam=1.0 / (c * n),
            elasticNetParam=0.0,
            standardization=False,
            tol=1e-6,
        )
    elif kind == "forest":
        est = RandomForestClassifier(
            featuresCol="features",
            labelCol="_label",
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf,
            impurity="gini",
            featureSubsetStrategy=subset,
            seed=seed,
            maxMemoryInMB=1024,
            cacheNodeIds=True,
            checkpointInterval=10,
        )
    else:
        raise ValueError(f"unknown classifier {kind!r}")
    try:
        return FittedModel(est.fit(data), spec, labels, n)
    finally:
        train.unpersist()


def fit_regressor(
    train: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    kind: str,
    *,
    alpha: float = 1.0,
    num_trees: int = 100,
    max_depth: int = 5,
    min_leaf: int = 1,
    seed: int = 42,
    cap: int | None = None,
    ids: Sequence[str] = ("PERSON_ID", "YEAR"),
) -> FittedModel:
    """Ridge regression (``kind='ridge'``) or a random forest considering all features at each split.

    ``cap`` and ``ids`` as in :func:`fit_classifier`.
    """
    if kind not in ("ridge", "forest"):
        raise ValueError(f"unknown regressor {kind!r}")
    train, spec, n = _training_rows(train, label, numeric, categorical, cap, ids)
    try:
        if kind == "forest":
            return FittedModel(fit_forest(train, label, spec, Settings(num_trees, max_depth, min_leaf, seed)), spec, None, n)
        data = assemble(train.select(*numeric, *categorical, F.col(label).cast("double").alias("_label")), spec, keep=["_label"])
        sd_y = train.agg(F.stddev_pop(F.col(label).cast("double")).alias("s")).first()["s"] or 1.0
        est = LinearRegression(
            featuresCol="features",
            labelCol="_label",
            regParam=alpha * sd_y / n,
            elasticNetParam=0.0,
            standardization=False,
            solver="normal",
            fitIntercept=True,
        )
        return FittedModel(est.fit(data), spec, None, n)
    finally:
        train.unpersist()


def score_classifier(fitted: FittedModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the predicted label and the probability of every class.

    ``prediction`` is the predicted class label; ``probability`` the model's
    probability of that class; ``probabilities`` the full array in label order.
    """
    data = assemble(df, fitted.spec, keep=list(keep))
    out = fitted.model.transform(data)
    labels = F.array(*[F.lit(v) for v in fitted.labels])
    probs = vector_to_array("probability")
    idx = F.col("prediction").cast("int")
    return out.select(
        *keep,
        F.element_at(labels, idx + 1).alias("prediction"),
        F.element_at(probs, idx + 1).alias("probability"),
        probs.alias("probabilities"),
    )


def score_regressor(fitted: FittedModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    if isinstance(fitted.model, Forest):
        return df.select(*keep, predictions(df, fitted.model, fitted.spec).alias("prediction"))
    data = assemble(df, fitted.spec, keep=list(keep))
    return fitted.model.transform(data).select(*keep, "prediction")


def feature_importance(fitted: FittedModel) -> list[tuple[str, str, float]]:
    """(encoded feature, source column, impurity importance) of a fitted forest."""
    imp = fitted.model.importances if isinstance(fitted.model, Forest) else fitted.model.featureImportances.toArray()
    return [(n, s, float(v)) for n, s, v in zip(fitted.spec.names, fitted.spec.sources, imp)]
