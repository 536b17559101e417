"""Exact search against a full sort of all scores."""

import numpy as np
import pytest

from surveyframe.llm import exact_search

VECTORS = "id long, vector array<long>"


def expected(queries, candidates, k):
    out = []
    for q, x in queries:
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in candidates if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 5, 200])
def test_equals_full_sort_with_ties_over_several_blocks(spark, monkeypatch, k):
    monkeypatch.setattr(exact_search, "CANDIDATE_BLOCK", 20)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 4)
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-2, 3, 4).tolist()) for i in range(90)]  # few values, so many equal scores
    queries = [r for r in rows if r[0] % 9 == 0]
    found = exact_search.search(spark, spark.createDataFrame(queries, VECTORS), spark.createDataFrame(rows, VECTORS), k)
    assert sorted(map(tuple, found.collect())) == expected(queries, rows, k)


def test_large_scores_are_exact(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, -1])]
    frame = spark.createDataFrame(rows, VECTORS)
    assert sorted(map(tuple, exact_search.search(spark, frame, frame, 2).collect())) == expected(rows, rows, 2)


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [None, 1.0]), (None, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = exact_search.integer_vectors(frame, "vec_id", "embedding", 64).collect()
    assert [tuple(r) for r in found] == [(1, [32, -1])]


def test_empty_tables_give_no_rows(spark):
    empty, one = spark.createDataFrame([], VECTORS), spark.createDataFrame([(1, [1])], VECTORS)
    assert exact_search.search(spark, empty, empty, 3).count() == 0
    assert exact_search.search(spark, one, one, 3).count() == 0
