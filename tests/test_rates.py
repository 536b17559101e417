"""Weighted rates and shares against brute-force answers on small tables with odd weights."""

from __future__ import annotations

from pyspark.sql import functions as F

from surveyframe.operators import rates

# (group, flag, weight): zero, negative and missing weights count only in the unweighted figures;
# group "c" has no usable weight at all and a NULL group drops out.
ROWS = [
    ("a", 1, 2.0),
    ("a", 0, 1.0),
    ("a", 1, 0.0),
    ("a", 0, None),
    ("b", 1, 3.5),
    ("b", 1, -1.0),
    ("b", 0, 0.5),
    ("c", 1, None),
    ("c", 0, 0.0),
    (None, 1, 9.0),
]


def _df(spark):
    return spark.createDataFrame(ROWS, "g string, flag int, w double")


def _brute(rows):
    out = {}
    for g in sorted({r[0] for r in rows if r[0] is not None}):
        part = [r for r in rows if r[0] == g]
        usable = [(f, w) for _, f, w in part if w is not None and w > 0]
        total = sum(w for _, w in usable)
        out[g] = (
            len(part),
            100.0 * sum(f for _, f, _ in part) / len(part),
            len(usable),
            total if usable else None,
            100.0 * sum(f * w for f, w in usable) / total if total > 0 else None,
        )
    return out


def test_weighted_rate_by_matches_brute_force(spark):
    got = {
        r["g"]: (r["rows"], r["rate"], r["weighted_rows"], r["weight_total"], r["weighted_rate"])
        for r in rates.weighted_rate_by(_df(spark), ["g"], F.col("flag"), F.col("w")).collect()
    }
    want = _brute(ROWS)
    assert set(got) == set(want)
    for g, values in want.items():
        for a, b in zip(got[g], values):
            assert (a is None and b is None) or abs(a - b) < 1e-12, (g, got[g], values)


def test_weighted_shares_fill_zero_cells_and_sum_to_100(spark):
    df = _df(spark).where(F.col("g").isNotNull()).withColumn("cat", F.col("flag").cast("string"))
    out = rates.share_within(df, "g", "cat", zero_fill=True, weight=F.col("w")).collect()
    cells = {(r["g"], r["cat"]): r for r in out}
    assert len(cells) == 6
    assert cells[("b", "0")]["weight_total"] == 0.5 and cells[("b", "1")]["weight_total"] == 3.5
    assert abs(cells[("b", "1")]["weighted_percent"] - 100.0 * 3.5 / 4.0) < 1e-12
    assert cells[("c", "1")]["weighted_percent"] is None
    for g in ("a", "b"):
        assert abs(sum(cells[(g, c)]["weighted_percent"] for c in ("0", "1")) - 100.0) < 1e-9
        assert abs(sum(cells[(g, c)]["percent"] for c in ("0", "1")) - 100.0) < 1e-9
