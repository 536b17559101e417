"""Evaluation operators against brute-force answers on small scored tables."""

from __future__ import annotations

import itertools
import random

from surveyframe.operators import evaluate


def _scored(spark, rows):
    return spark.createDataFrame(rows, "label int, prediction int, probability double")


def _brute_auc(rows):
    pos = [p for l, _, p in rows if l == 1]
    neg = [p for l, _, p in rows if l != 1]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pairwise_count(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        p = round(rng.random(), 2)  # repeated scores make ties
        label = 1 if rng.random() < p else 0
        rows.append((label, int(p >= 0.5), p))
    got = evaluate.roc_auc(_scored(spark, rows)).first()
    assert got["rows"] == 400
    assert abs(got["auc"] - _brute_auc(rows)) < 1e-12


def test_roc_curve_points(spark):
    rows = [(1, 1, 0.9), (0, 1, 0.9), (1, 1, 0.8), (0, 0, 0.3), (0, 0, 0.1)]
    curve = sorted(tuple(r) for r in evaluate.roc_curve(_scored(spark, rows)).collect())
    assert curve == [
        (0, None, 0.0, 0.0),
        (1, 0.9, 1 / 3, 0.5),
        (2, 0.8, 1 / 3, 1.0),
        (3, 0.3, 2 / 3, 1.0),
        (4, 0.1, 1.0, 1.0),
    ]


def test_roc_curve_starts_at_zero_without_a_class(spark):
    curve = evaluate.roc_curve(_scored(spark, [(1, 1, 0.5)])).orderBy("step").collect()
    assert [tuple(r) for r in curve] == [(0, None, 0.0, 0.0), (1, 0.5, None, 1.0)]


def test_auc_half_when_scores_equal_and_null_without_a_class(spark):
    same = [(1, 1, 0.5), (0, 1, 0.5), (0, 1, 0.5)]
    assert evaluate.roc_auc(_scored(spark, same)).first()["auc"] == 0.5
    one_class = [(1, 1, 0.5), (1, 1, 0.7)]
    assert evaluate.roc_auc(_scored(spark, one_class)).first()["auc"] is None


def test_confusion_grid_and_metrics(spark):
    rows = [(0, 0, 0.1), (0, 1, 0.6), (1, 1, 0.7), (1, 1, 0.8), (2, 1, 0.9)]
    conf = {(r["label"], r["prediction"]): r["rows"] for r in evaluate.confusion_matrix(_scored(spark, rows)).collect()}
    assert len(conf) == 9 and sum(conf.values()) == 5 and conf[(2, 2)] == 0
    m = evaluate.classification_metrics(_scored(spark, rows), positive=1).first()
    f1 = {0: 2 / 3, 1: 2 * 2 / (2 * 2 + 2 + 0), 2: 0.0}
    assert abs(m["accuracy"] - 3 / 5) < 1e-12
    assert abs(m["macro_f1"] - sum(f1.values()) / 3) < 1e-12
    assert abs(m["f1_positive"] - f1[1]) < 1e-12


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "actual double, prediction double")
    m = evaluate.regression_metrics(df).first()
    assert m["test_rows"] == 3
    assert abs(m["mae"] - 1.0) < 1e-12
    assert abs(m["rmse"] - (5 / 3) ** 0.5) < 1e-12
    assert abs(m["r2"] - (1 - 5 / 2)) < 1e-12


def _brute_report(rows):
    classes = sorted({l for l, _ in rows} | {p for _, p in rows})
    out = {}
    for c in classes:
        tp = sum(1 for l, p in rows if l == c and p == c)
        fp = sum(1 for l, p in rows if l != c and p == c)
        fn = sum(1 for l, p in rows if l == c and p != c)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0
        out[str(c)] = (prec, rec, f1, tp + fn)
    n = len(rows)
    out["macro avg"] = tuple(sum(v[i] for v in out.values()) / len(classes) for i in range(3)) + (n,)
    per = [out[str(c)] for c in classes]
    out["weighted avg"] = tuple(sum(v[i] * v[3] for v in per) / n for i in range(3)) + (n,)
    return out


def test_grouped_class_report_matches_brute_force(spark):
    rng = random.Random(11)
    by_model = {
        # made-up predictions; class 9 is only ever predicted, never actual
        "a": [(rng.choice([1, 2, 3]), rng.choice([1, 2, 3, 9])) for _ in range(60)],
        "b": [(rng.choice([1, 2]), rng.choice([1, 2])) for _ in range(25)],
    }
    rows = [(m, l, p, 0.5) for m, pairs in by_model.items() for l, p in pairs]
    scored = spark.createDataFrame(rows, "model string, label int, prediction int, probability double")
    got = {(r["model"], r["class"]): (r["precision"], r["recall"], r["f1"], r["support"])
           for r in evaluate.class_report(scored, group=["model"]).collect()}
    want = {(m, c): v for m, pairs in by_model.items() for c, v in _brute_report(pairs).items()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key][3] == values[3], key
        assert all(abs(g - w) < 1e-12 for g, w in zip(got[key][:3], values[:3])), key
