"""Model evaluation over scored tables.

These operators take a table of labels and predictions rather than a model, so
any scorer (a fitted pipeline or a fixed baseline) can be checked the same way.
Every metric is an aggregate over counts; nothing gathers scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A confusion grid is classes x classes; refuse label columns that are not codes.
MAX_CLASSES = 1_000


def confusion_matrix(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    group: Sequence[str] = (),
    classes: Sequence[object] = (),
) -> DataFrame:
    """Counts by actual and predicted class, over ``classes`` and all classes seen in either column.

    Zero cells are included. The class list of each group is gathered in an
    aggregate (bounded by ``MAX_CLASSES``) and expanded into its grid.
    """
    g = list(group)
    counts = scored.groupBy(*g, label, prediction).agg(F.count(F.lit(1)).alias("rows"))
    stated = F.array(*map(F.lit, classes)).cast(f"array<{dict(scored.dtypes)[label]}>")
    seen = (
        counts.select(*g, F.col(label).alias("_c"))
        .unionByName(counts.select(*g, F.col(prediction).alias("_c")))
        .where(F.col("_c").isNotNull())
        .groupBy(*g)
        .agg(F.array_sort(F.array_union(F.collect_set("_c"), stated)).alias("_classes"))
    )
    grid = seen.select(
        *g,
        F.when(F.size("_classes") <= MAX_CLASSES, F.col("_classes"))
        .otherwise(F.raise_error(F.lit("too many classes for a confusion matrix")))
        .alias("_classes"),
    ).select(*g, F.explode("_classes").alias(label), "_classes").select(
        *g, label, F.explode("_classes").alias(prediction)
    )
    return grid.join(counts, [*g, label, prediction], "left").select(
        *g, label, prediction, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def per_class_counts(confusion: DataFrame, label: str = "label", prediction: str = "prediction", group: Sequence[str] = ()) -> DataFrame:
    """TP, FP, FN and support of every class, from a zero-filled confusion matrix."""
    g = list(group)
    tp = confusion.where(F.col(label) == F.col(prediction)).select(*g, F.col(label).alias("class"), F.col("rows").alias("tp"))
    support = confusion.groupBy(*g, F.col(label).alias("class")).agg(F.sum("rows").alias("support"))
    predicted = confusion.groupBy(*g, F.col(prediction).alias("class")).agg(F.sum("rows").alias("predicted"))
    return (
        tp.join(support, [*g, "class"], "full")
        .join(predicted, [*g, "class"], "full")
        .select(
            *g,
            "class",
            F.coalesce("tp", F.lit(0)).alias("tp"),
            (F.coalesce("predicted", F.lit(0)) - F.coalesce("tp", F.lit(0))).alias("fp"),
            (F.coalesce("support", F.lit(0)) - F.coalesce("tp", F.lit(0))).alias("fn"),
            F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        )
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0 / 0 giving 0."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def class_scores(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 of each class; any 0/0 gives 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*",
        _ratio(tp.cast("double"), tp + fp).alias("precision"),
        _ratio(tp.cast("double"), tp + fn).alias("recall"),
        _ratio(2.0 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def classification_metrics(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    group: Sequence[str] = (),
    positive: object | None = None,
    classes: Sequence[object] = (),
) -> DataFrame:
    """Rows, accuracy and macro F1 (mean over ``classes`` and all classes seen) per group.

    With ``positive``, also the F1 of that class (0 when it never appears).
    """
    g = list(group)
    conf = confusion_matrix(scored, label, prediction, g, classes)
    scores = class_scores(per_class_counts(conf, label, prediction, g))
    aggs = [
        F.sum("support").cast("bigint").alias("rows"),
        F.try_divide(F.sum("tp"), F.sum("support")).alias("accuracy"),
    ]
    if positive is not None:
        aggs.append(F.coalesce(F.max(F.when(F.col("class") == F.lit(positive), F.col("f1"))), F.lit(0.0)).alias("f1_positive"))
    aggs.append(F.avg("f1").alias("macro_f1"))
    return scores.groupBy(*g).agg(*aggs)


def class_report(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    group: Sequence[str] = (),
    classes: Sequence[object] = (),
) -> DataFrame:
    """Precision, recall, F1 and support of ``classes`` and all classes seen, with macro and weighted means, per group."""
    g = list(group)
    conf = confusion_matrix(scored, label, prediction, g, classes)
    return report_from_scores(class_scores(per_class_counts(conf, label, prediction, g)), g)


def report_from_scores(per: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Class rows of :func:`class_scores` output followed by their macro and weighted means per group."""
    g = list(group)
    rows = per.select(*g, F.col("class").cast("string").alias("class"), "precision", "recall", "f1", "support")
    total = F.sum("support")
    macro = per.groupBy(*g).agg(
        F.lit("macro avg").alias("class"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.cast("bigint").alias("support"),
    )
    weighted = per.groupBy(*g).agg(
        F.lit("weighted avg").alias("class"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _ratio(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.cast("bigint").alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted)


def _score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    return scored.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )


def _cumulative(by_score: DataFrame, buckets: int = 256) -> DataFrame:
    """Running totals of positives and negatives at or above each threshold, descending.

    Thresholds are split into ranges by approximate quantiles (a fitted list of
    at most ``buckets`` cut points); running sums are taken within each range
    and shifted by the totals of the ranges above it. No window spans all
    thresholds, so no single task holds them all.
    """
    cuts = by_score.agg(
        F.percentile_approx("threshold", [i / buckets for i in range(1, buckets)], 10_000).alias("q")
    ).first()["q"] or []
    splits = [float("-inf")] + sorted({float(c) for c in cuts}) + [float("inf")]
    splits = sorted(set(splits))
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="threshold", outputCol="_b", handleInvalid="keep").transform(by_score)
    totals = bucketed.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"), F.count(F.lit(1)).alias("_bk"))
    above = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_bk").over(above), F.lit(0)).alias("_ok"),
    )
    within = Window.partitionBy("_b").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    return bucketed.join(F.broadcast(offsets), "_b").select(
        "threshold",
        "pos",
        "neg",
        (F.col("_ok") + F.row_number().over(Window.partitionBy("_b").orderBy(F.desc("threshold")))).cast("int").alias("step"),
        (F.col("_op") + F.sum("pos").over(within)).alias("cum_pos"),
        (F.col("_on") + F.sum("neg").over(within)).alias("cum_neg"),
    )


def roc_curve(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """False and true positive rates at every distinct score, from (0, 0); collinear points kept."""
    by_score = _score_counts(scored, label, score)
    cum = _cumulative(by_score)
    totals = by_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p, n = int(totals["P"] or 0), int(totals["N"] or 0)

    def rate(c: str, d: int) -> Column:
        return (F.col(c) / F.lit(d)) if d > 0 else F.lit(None).cast("double")

    first = scored.sparkSession.createDataFrame([(0, None, 0.0, 0.0)], "step int, threshold double, fpr double, tpr double")
    body = cum.select("step", "threshold", rate("cum_neg", n).alias("fpr"), rate("cum_pos", p).alias("tpr"))
    return first.unionByName(body)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Trapezoid area under the ROC curve, as one aggregate over distinct scores.

    Each threshold adds ``neg/N * (tpr before + tpr after) / 2``; the running
    totals come from :func:`_cumulative`. NULL when a class is absent.
    """
    by_score = _score_counts(scored, label, score)
    cum = _cumulative(by_score)
    totals = by_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(F.col("pos") + F.col("neg")).alias("R")).first()
    p, n = int(totals["P"] or 0), int(totals["N"] or 0)
    rows = scored.where(F.col(score).isNotNull()).count() if totals["R"] is None else int(totals["R"])
    if p == 0 or n == 0:
        return scored.sparkSession.createDataFrame([(rows, None)], "rows bigint, auc double")
    piece = F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")) / F.lit(2.0 * p * n)
    return cum.agg(F.sum(piece).alias("auc")).select(F.lit(rows).cast("bigint").alias("rows"), "auc")


def regression_metrics(
    scored: DataFrame, actual: str = "actual", prediction: str = "prediction", group: Sequence[str] = ()
) -> DataFrame:
    """Test rows, MAE, RMSE and R² (around the scored rows' own mean) per group."""
    err = F.col(prediction) - F.col(actual)
    sst = F.var_pop(actual) * F.count(F.lit(1))
    sse = F.sum(err * err)
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
    )


def calibration_by(scored: DataFrame, key: Sequence[str], label: str = "label", probability: str = "probability") -> DataFrame:
    """Actual against mean predicted rate (x 100) per key."""
    return scored.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg(label) * 100.0).alias("actual_rate"),
        (F.avg(probability) * 100.0).alias("predicted_rate"),
    )


def error_rate_by(scored: DataFrame, key: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Percent of rows misclassified per key."""
    return scored.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg((F.col(label) != F.col(prediction)).cast("int")) * 100.0).alias("error_pct"),
    )


def best_model(metrics: DataFrame, metric: str, higher_is_better: bool, prefer: str, model: str = "model", group: Sequence[str] = ()) -> DataFrame:
    """Flag the best model per group on ``metric``; ``prefer`` wins ties."""
    order = F.desc(metric) if higher_is_better else F.asc(metric)
    w = Window.partitionBy(*group).orderBy(order, F.when(F.col(model) == prefer, 0).otherwise(1), F.asc(model))
    return metrics.withColumn("is_best", F.row_number().over(w) == 1)
