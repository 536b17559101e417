"""Residuals by age band and the forecast backtest join, on small tables the tests build."""

from __future__ import annotations

import os
import statistics
import tempfile
from datetime import date

from surveyframe.plans.forecasting import forecast_backtest
from surveyframe.plans.modelling import residuals_by_band


def test_residuals_by_band_match_brute_force(spark):
    # (YEAR, AGE, actual, prediction); age 0 and NULL fall in no band, 30 is alone in its band
    rows = [
        (2024, 20.0, 300.0, 350.0),
        (2024, 24.0, 200.0, 180.0),
        (2024, 16.0, 410.0, 400.0),
        (2024, 30.0, 500.0, 450.0),
        (2024, 0.0, 100.0, 130.0),
        (2024, None, 250.0, 200.0),
        (2023, 20.0, 300.0, 310.0),
        (2024, 24.0, 200.0, 180.0),
    ]
    df = spark.createDataFrame(rows, "YEAR int, AGE double, actual double, prediction double")
    got = {(r["YEAR"], r["band"]): r for r in residuals_by_band(df).collect()}
    assert set(got) == {(2024, "16–24"), (2024, "25–34"), (2024, None), (2023, "16–24")}
    res = [350.0 - 300.0, 180.0 - 200.0, 400.0 - 410.0, 180.0 - 200.0]
    young = got[(2024, "16–24")]
    assert young["rows"] == 4 and young["band_order"] == 2
    assert abs(young["mean_residual"] - statistics.mean(res)) < 1e-9
    assert abs(young["sd_residual"] - statistics.stdev(res)) < 1e-9
    assert abs(young["mae"] - statistics.mean(abs(r) for r in res)) < 1e-9
    assert abs(young["rmse"] - statistics.mean(r * r for r in res) ** 0.5) < 1e-9
    assert got[(2024, "25–34")]["sd_residual"] is None
    assert got[(2024, None)]["rows"] == 2


def test_forecast_backtest_compares_chosen_with_persistence(spark):
    folder = tempfile.mkdtemp(prefix="backtest-")
    months = [date(2023, m, 1) for m in range(10, 13)] + [date(2024, m, 1) for m in (1, 2, 4)]
    series = [("A", m, 50.0 + i) for i, m in enumerate(months)]       # December 2023 value 52
    series += [("B", date(2023, m, 1), 40.0) for m in range(1, 13)]    # ends before the test year
    spark.createDataFrame(series, "REGION_CODE string, month date, rate double").write.parquet(f"{folder}/series")
    chosen = [("A", 1, 1, 0, "t", 0.5, 1.0, True), ("B", 0, 0, 0, "c", None, 0.0, False)]
    spark.createDataFrame(
        chosen, "REGION_CODE string, p int, d int, q int, trend string, mae double, future_sd double, non_flat boolean"
    ).write.parquet(f"{folder}/chosen")
    paths = {"series": os.path.join(folder, "series"), "chosen": os.path.join(folder, "chosen")}
    got = {r["REGION_CODE"]: r for r in forecast_backtest(spark, paths, ["REGION_CODE"]).collect()}
    naive = statistics.mean([abs(53.0 - 52.0), abs(54.0 - 52.0), abs(55.0 - 52.0)])
    assert got["A"]["test_months"] == 3
    assert abs(got["A"]["persistence_mae"] - naive) < 1e-12
    assert abs(got["A"]["improvement"] - (naive - 0.5)) < 1e-12
    assert got["A"]["chosen_beats_persistence"] is True
    assert got["B"]["test_months"] == 0
    assert got["B"]["persistence_mae"] is None and got["B"]["chosen_beats_persistence"] is None
