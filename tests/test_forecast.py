"""ARIMA fitting and keyed forecasting on generated series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from surveyframe.operators import forecast as fc


def _series(spark):
    rows = []
    for key, start, months, gap in (("A", dt.date(2022, 1, 1), 36, 5), ("B", dt.date(2023, 6, 1), 10, None)):
        for i in range(months):
            if i == gap:
                continue
            m = (start.month - 1 + i) % 12 + 1
            y = start.year + (start.month - 1 + i) // 12
            rows.append((key, dt.date(y, m, 1), 60.0 + i % 4))
    return spark.createDataFrame(rows, "REGION_CODE string, month date, rate double")


def test_gap_fill_carries_forward(spark):
    filled = {(r[0], r[1]): (r[2], r[3]) for r in fc.gap_fill(_series(spark), ["REGION_CODE"]).collect()}
    assert filled[("A", dt.date(2022, 6, 1))] == (False, 60.0 + 4 % 4)
    assert len([k for k in filled if k[0] == "A"]) == 36


def test_chosen_forecast_falls_back_to_persistence(spark):
    series = _series(spark)
    cands = fc.candidate_forecasts(
        fc.gap_fill(series, ["REGION_CODE"]), ["REGION_CODE"], [(1, 0, 0, "c")], "2023-12-01", 2024, 6
    )
    board = fc.leaderboard(cands, ["REGION_CODE"])
    chosen = fc.choose_forecaster(board, ["REGION_CODE"], 0.02)
    out = fc.chosen_forecast(series, cands, chosen.where("REGION_CODE = 'A'"), ["REGION_CODE"], 6).collect()
    methods = {r["REGION_CODE"]: r["method"] for r in out}
    assert methods == {"A": "arima", "B": "persistence"}
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in out)


def test_spread_groups_keeps_one_partition_per_core_and_whole_groups(spark):
    rows = [(g, i) for g in range(40) for i in range(g % 7 + 1)]  # groups of 1 to 7 rows, a few kilobytes
    df = spark.createDataFrame(rows, "g int, i int")
    spread = fc.spread_groups(df, ["g"])
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism

    def size(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"g": [int(pdf["g"].iloc[0])], "n": [len(pdf)]})

    got = {r["g"]: r["n"] for r in spread.groupBy("g").applyInPandas(size, "g int, n long").collect()}
    assert got == {g: g % 7 + 1 for g in range(40)}
