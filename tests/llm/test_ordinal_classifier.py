"""The ordinal classifier on held-out made-up texts of three grades."""

import random

import numpy as np
from corpus_rows import documents, prose

from surveyframe.llm.ordinal_classifier import fit_ordinal, score_texts, text_features

TELLING = [["spam", "casino", "winner"], ["fine", "okay", "average"], ["careful", "proof", "evidence"]]


def graded(seed, n):
    draw = random.Random(seed)
    grades = [draw.randrange(3) for _ in range(n)]
    texts = [" ".join(draw.sample([*prose(draw.random(), 30), *draw.choices(TELLING[g], k=4)], 34)) for g in grades]
    return texts, grades


def test_held_out_grades(spark):
    texts, grades = graded(1, 900)
    model = fit_ordinal(text_features(texts), grades, 3)
    assert (np.diff(model.thresholds) > 0).all()
    texts, grades = graded(2, 300)
    rows = score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    assert np.mean([round(r.expected_grade) == g for r, g in zip(rows, grades)]) > 0.95
    assert np.mean([r.kept == (g == 2) for r, g in zip(rows, grades)]) > 0.95


def test_odd_rows(spark):
    unfitted = fit_ordinal([], [], 3)
    rows = score_texts(documents(spark, [None, "", "a", "a"]), unfitted).collect()
    assert [r.kept for r in rows] == [True] * 4  # nothing speaks against any
    one_grade = fit_ordinal(text_features(["a b", "a c"]), [2, 2], 3)
    assert all(r.kept for r in score_texts(documents(spark, ["a b", None]), one_grade).collect())
    assert score_texts(documents(spark, []), unfitted).count() == 0
