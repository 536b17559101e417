"""Descriptive statistics on small hand-made columns, edge cases included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from surveyframe.operators import profile, rates, stats


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 1.0, 4.0, None]], "x double")
    rows = stats.histogram(df, "x", 4, F.avg("_v"), "mean").orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [1, 2, 0, 1]  # the maximum falls in the last bin
    assert rows[0]["lo"] == 0.0 and rows[-1]["hi"] == 4.0
    assert rows[0]["mean"] == pytest.approx(1.5)


def test_histogram_of_a_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = stats.histogram(df, "x", 3, F.avg("_v"), "mean").orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [2, 0, 0]


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.5, 5.0)], "a double, b double, c double"
    )
    got = {(r["x"], r["y"]): (r["pair_rows"], r["corr"]) for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    xs, ys = [1.0, 2.0, 4.0], [2.0, 4.0, 8.5]
    mx, my = sum(xs) / 3, sum(ys) / 3
    r = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(
        sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys)
    )
    assert got[("a", "b")][0] == 3 and got[("a", "b")][1] == pytest.approx(r)
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")][1] is None and got[("c", "c")][1] is None
    assert got[("a", "a")] == (4, 1.0)


def test_box_stats(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = stats.box_stats(df, "x").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.75, 4.5, 6.25)
    assert r["whisker_low"] == 1.0 and r["whisker_high"] == 7.0 and r["outliers"] == 1


def test_quantile_trim_variants(spark):
    df = spark.createDataFrame([(float(v),) for v in range(-1, 100)] + [(None,)], "x double")
    lo, hi = stats.trim_bounds(df.where("x IS NOT NULL"), "x", 0.01, 0.99)
    assert (lo, hi) == (0.0, 98.0)
    assert stats.trim_by_quantile(df, "x", None, 0.99).count() == 100
    assert stats.trim_by_quantile(df, "x", None, 0.99, above=0.0).count() == 97
    assert stats.trim_by_quantile(df, "x", 0.01, 0.99).count() == 99


def test_shares_fill_zero_cells(spark):
    df = spark.createDataFrame([(2019, "a"), (2019, "b"), (2020, "a")], "y int, c string")
    got = {(r["y"], r["c"]): (r["count"], r["percent"]) for r in rates.share_within(df, "y", "c", zero_fill=True).collect()}
    assert got == {(2019, "a"): (1, 50.0), (2019, "b"): (1, 50.0), (2020, "a"): (1, 100.0), (2020, "b"): (0, 0.0)}


def test_value_counts_and_distinct_values(spark):
    df = spark.createDataFrame([("x", "1"), ("y", "1"), ("x", None), ("x", "2")], "a string, b string")
    vc = {(r["variable"], r["value"]): (r["rows"], r["rank"]) for r in profile.value_counts(df, ["a", "b"]).collect()}
    assert vc[("a", "x")] == (3, 1) and vc[("b", "1")] == (2, 1) and ("b", None) not in vc
    dv = {r["variable"]: (r["distinct_count"], r["has_null"], r["values"]) for r in profile.distinct_values(df, ["a", "b"]).collect()}
    assert dv == {"a": (2, False, ["x", "y"]), "b": (2, True, ["1", "2"])}


def test_missingness_rank(spark):
    df = spark.createDataFrame([(None, None, "z"), ("x", None, "z")], "a string, b string, c string")
    rows = {r["variable"]: (r["missing_pct"], r["rank"]) for r in profile.missingness(df).collect()}
    assert rows == {"b": (100.0, 1), "a": (50.0, 2), "c": (0.0, 3)}


def test_distributed_quantiles_match_buffered(spark):
    import random

    rng = random.Random(3)
    values = [round(rng.gauss(50, 20), 3) for _ in range(5000)] + [7.0] * 1500  # a hot value
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    exact = stats.column_quantiles(df, ["x"], probs)["x"]
    searched = stats.distributed_quantiles(df, "x", probs, buckets=16)
    assert searched == pytest.approx(exact, rel=1e-12, abs=1e-12)
    assert stats.column_quantiles(df, ["x"], probs, max_buffered=10)["x"] == pytest.approx(exact, rel=1e-12, abs=1e-12)
