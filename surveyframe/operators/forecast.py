"""Forecasting many rate series at once, one series per key.

The microdata are first reduced to one short series per key (a region, or the
whole nation with no key) by an ordinary aggregate. Calendars, gap filling and
persistence are DataFrame operations; the ARIMA fits run in
``groupBy(keys + candidate).applyInPandas``, so every executor fits its own
series and no series waits for another. Rows reaching Python are already
aggregated: a few dozen months per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from surveyframe.operators import arima


def gap_fill(series: DataFrame, keys: Sequence[str], time: str = "month", value: str = "rate") -> DataFrame:
    """Every month from each key's first to last observed month, gaps carried forward.

    ``observed`` marks months with data. The calendar is generated per key with
    ``sequence``; the fill is a window partitioned by key, whose partitions are
    one short series each.
    """
    k = list(keys)
    spans = series.groupBy(*k).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    calendar = spans.select(*k, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(time))
    joined = calendar.join(series.select(*k, time, value), [*k, time], "left")
    w = Window.partitionBy(*k).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *k,
        time,
        F.col(value).isNotNull().alias("observed"),
        F.last(value, ignorenulls=True).over(w).alias(value),
    )


def future_periods(series: DataFrame, keys: Sequence[str], horizon: int, time: str = "month") -> DataFrame:
    """The ``horizon`` month starts after each key's last observed month."""
    k = list(keys)
    last = series.groupBy(*k).agg(F.max(time).alias("_last"))
    return last.select(*k, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "_last").select(
        *k, F.col("step").cast("int").alias("step"), F.add_months("_last", F.col("step")).alias(time)
    )


def _attach(df: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a per-key table; with no keys it has one row, whose values become literals."""
    if keys:
        return df.join(small, list(keys), how)
    row = small.first()
    fields = small.schema.fields
    if row is None:
        return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in fields])


def last_values(series: DataFrame, keys: Sequence[str], time: str = "month", value: str = "rate") -> DataFrame:
    """Each key's value at its latest period."""
    return series.groupBy(*keys).agg(F.max_by(value, time).alias("last_value"), F.max(time).alias("last_period"))


def persistence_forecast(series: DataFrame, keys: Sequence[str], horizon: int, time: str = "month", value: str = "rate") -> DataFrame:
    """Last-value forecast with equal bounds for ``horizon`` periods."""
    k = list(keys)
    cal = future_periods(series, k, horizon, time)
    last = last_values(series, k, time, value)
    joined = _attach(cal, last, k)
    return joined.select(
        *k,
        time,
        F.col("last_value").alias("forecast"),
        F.col("last_value").alias("lower"),
        F.col("last_value").alias("upper"),
        F.lit("persistence").alias("method"),
    )


def persistence_backtest(
    series: DataFrame, keys: Sequence[str], origin: str, test_year: int, time: str = "month", value: str = "rate"
) -> DataFrame:
    """MAE of the last value at or before ``origin`` against the observed months of ``test_year``."""
    k = list(keys)
    origin_date = F.to_date(F.lit(origin))
    origin_value = series.where(F.col(time) <= origin_date).groupBy(*k).agg(F.max_by(value, time).alias("_origin"))
    held = series.where(F.year(time) == test_year).select(*k, time, value)
    scored = _attach(held, origin_value, k, "left")
    per_key = scored.groupBy(*k).agg(
        F.count(F.lit(1)).cast("int").alias("test_months"),
        F.avg(F.abs(F.col(value) - F.col("_origin"))).alias("mae"),
    )
    if not k:
        return per_key.select(F.coalesce("test_months", F.lit(0)).cast("int").alias("test_months"), "mae")
    keyset = series.select(*k).distinct()
    return keyset.join(per_key, k, "left").select(
        *k, F.coalesce("test_months", F.lit(0)).cast("int").alias("test_months"), "mae"
    )


def _candidate_rows(candidates: Sequence[tuple[int, int, int, str]]):
    return F.array(
        *[
            F.struct(F.lit(p).alias("p"), F.lit(d).alias("d"), F.lit(q).alias("q"), F.lit(t).alias("trend"))
            for p, d, q, t in candidates
        ]
    )


def candidate_forecasts(
    filled: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[tuple[int, int, int, str]],
    origin: str,
    test_year: int,
    horizon: int,
    time: str = "month",
    value: str = "rate",
) -> DataFrame:
    """Score and refit every ARIMA candidate of every key in parallel.

    For each key and candidate: fit on periods up to ``origin``, forecast the
    periods of ``test_year`` and take the MAE over the observed ones; refit on
    all periods and forecast ``horizon`` steps with a 95% interval, whose point
    forecasts give ``future_sd`` (sample sd). One output row per forecast step;
    a failed fit yields no rows.
    """
    k = list(keys)
    key_fields = [f for f in filled.schema.fields if f.name in k]
    schema = StructType(
        key_fields
        + [
            StructField("p", IntegerType()),
            StructField("d", IntegerType()),
            StructField("q", IntegerType()),
            StructField("trend", StringType()),
            StructField("mae", DoubleType()),
            StructField("future_sd", DoubleType()),
            StructField("step", IntegerType()),
            StructField("forecast", DoubleType()),
            StructField("lower", DoubleType()),
            StructField("upper", DoubleType()),
        ]
    )
    origin_date = dt.date.fromisoformat(origin)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        p, d, q, trend = (int(pdf["p"].iloc[0]), int(pdf["d"].iloc[0]), int(pdf["q"].iloc[0]), str(pdf["trend"].iloc[0]))
        months = pd.to_datetime(pdf[time]).dt.date.to_numpy()
        y = pdf[value].to_numpy(dtype=float)
        observed = pdf["observed"].to_numpy(dtype=bool)
        try:
            train = months <= origin_date
            test = np.array([m.year == test_year and m > origin_date for m in months])
            mae = None
            if train.sum() > 0 and test.any():
                fit = arima.fit_arima(y[train], p, d, q, with_mean=True)
                steps = int(np.flatnonzero(test).max() - np.flatnonzero(train).max())
                point, _, _ = arima.forecast(fit, y[train], steps)
                idx = np.flatnonzero(test & observed) - np.flatnonzero(train).max() - 1
                if len(idx):
                    mae = float(np.mean(np.abs(y[test & observed] - point[idx])))
            full = arima.fit_arima(y, p, d, q, with_mean=True)
            point, lo, hi = arima.forecast(full, y, horizon)
            if not np.all(np.isfinite(point)):
                raise ValueError("non-finite forecast")
        except (ValueError, np.linalg.LinAlgError, FloatingPointError):
            return pd.DataFrame(columns=schema.fieldNames())
        sd = float(np.std(point, ddof=1)) if horizon > 1 else 0.0
        out = pd.DataFrame(
            {
                "p": p,
                "d": d,
                "q": q,
                "trend": trend,
                "mae": mae,
                "future_sd": sd,
                "step": np.arange(1, horizon + 1, dtype="int32"),
                "forecast": point,
                "lower": np.minimum(lo, point),
                "upper": np.maximum(hi, point),
            }
        )
        for key in k:
            out.insert(0, key, pdf[key].iloc[0])
        return out[schema.fieldNames()]

    group = [*k, "p", "d", "q", "trend"]
    expanded = filled.select(*k, time, value, "observed", F.inline(_candidate_rows(candidates)))
    return spread_groups(expanded, group).groupBy(*group).applyInPandas(fit_group, schema)


def spread_groups(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """``df`` hash-partitioned on ``group`` into one partition per core.

    Each group is a CPU-bound Python fit over a few dozen rows, so the input is
    a few kilobytes; adaptive execution would merge such a shuffle into a
    single task and run every fit in turn. An explicit partition count is kept
    as it is, and the grouping that follows reuses this partitioning.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *group)


def leaderboard(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and candidate, ranked by MAE ascending, then forecast sd descending."""
    k = list(keys)
    rows = forecasts.where(F.col("step") == 1).select(*k, "p", "d", "q", "trend", "mae", "future_sd")
    w = Window.partitionBy(*k).orderBy(F.asc_nulls_last("mae"), F.desc("future_sd"), "p", "d", "q")
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def choose_forecaster(board: DataFrame, keys: Sequence[str], min_sd: float) -> DataFrame:
    """Per key, the best-ranked candidate whose forecast sd reaches ``min_sd``, else rank 1."""
    k = list(keys)
    non_flat = F.col("future_sd") >= min_sd
    w = Window.partitionBy(*k).orderBy(F.when(non_flat, 0).otherwise(1), "rank")
    return (
        board.withColumn("non_flat", non_flat)
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(*k, "p", "d", "q", "trend", "mae", "future_sd", "non_flat")
    )


def chosen_forecast(
    series: DataFrame,
    forecasts: DataFrame,
    chosen: DataFrame,
    keys: Sequence[str],
    horizon: int,
    time: str = "month",
    value: str = "rate",
) -> DataFrame:
    """Forecast of each key's chosen candidate on its calendar, falling back to persistence.

    A key with no successful fit, or a missing forecast, takes the last
    observed value with method ``persistence``; missing bounds take the
    forecast.
    """
    k = list(keys)
    cal = future_periods(series, k, horizon, time)
    last = last_values(series, k, time, value)
    picked = forecasts.join(chosen.select(*k, "p", "d", "q", "trend"), [*k, "p", "d", "q", "trend"], "left_semi")
    picked = picked.select(*k, "step", "p", "d", "q", F.col("forecast").alias("_f"), F.col("lower").alias("_l"), F.col("upper").alias("_u"))
    base = _attach(cal, last, k, "left")
    joined = base.join(picked, [*k, "step"], "left")
    ok = F.col("_f").isNotNull()
    fc = F.when(ok, F.col("_f")).otherwise(F.col("last_value"))
    return joined.select(
        *k,
        time,
        fc.alias("forecast"),
        F.coalesce(F.when(ok, F.col("_l")), fc).alias("lower"),
        F.coalesce(F.when(ok, F.col("_u")), fc).alias("upper"),
        F.when(ok, F.lit("arima")).otherwise(F.lit("persistence")).alias("method"),
        "p",
        "d",
        "q",
    )


def auto_arima_backtest_and_forecast(
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    train_end: int,
    horizon: int,
) -> DataFrame:
    """Automatically ordered ARIMA per key: a backtest from ``train_end`` and a forecast after the last period.

    Periods are integers (years). For each key, the stepwise search runs once on
    periods up to ``train_end`` (forecasting the later periods, aligned by
    period) and once on all periods (forecasting ``horizon`` periods). Periods
    missing between a key's first and last take the latest earlier value; they are
    not tested. A key too short to fit falls back to persistence, with the last value
    as forecast and bounds. Output rows carry ``kind``
    (``backtest`` or ``forecast``), the period, actual (backtest only), forecast,
    bounds, method and order.
    """
    k = list(keys)
    key_fields = [f for f in series.schema.fields if f.name in k]
    schema = StructType(
        key_fields
        + [
            StructField("kind", StringType()),
            StructField(time, IntegerType()),
            StructField("actual", DoubleType()),
            StructField("forecast", DoubleType()),
            StructField("lower", DoubleType()),
            StructField("upper", DoubleType()),
            StructField("method", StringType()),
            StructField("p", IntegerType()),
            StructField("d", IntegerType()),
            StructField("q", IntegerType()),
        ]
    )

    def run(y: np.ndarray, steps: int):
        try:
            fit = arima.auto_arima(y) if len(y) >= 3 else None
            if fit is not None:
                point, lo, hi = arima.forecast(fit, y, steps)
                if np.all(np.isfinite(point)):
                    lo, hi = (np.where(np.isfinite(bound), bound, point) for bound in (lo, hi))
                    return point, lo, hi, "arima", (fit.p, fit.d, fit.q)
        except (ValueError, np.linalg.LinAlgError):
            pass  # this key has no usable fit; the others are not affected
        last = np.full(steps, y[-1]) if len(y) else np.full(steps, np.nan)
        return last, last, last, "persistence", (None, None, None)

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        observed = pdf.set_index(time)[value].astype(float).sort_index()
        filled = observed.reindex(range(int(observed.index.min()), int(observed.index.max()) + 1)).ffill()
        periods, y = filled.index.to_numpy(dtype=int), filled.to_numpy()
        rows = []
        train = periods <= train_end
        test_periods = periods[~train]
        if train.any() and len(test_periods):
            steps = int(test_periods.max() - train_end)
            point, lo, hi, method, order = run(y[train], steps)
            for per in (p for p in test_periods if p in observed.index):
                i, actual = int(per - train_end - 1), observed[per]
                rows.append(("backtest", int(per), float(actual), point[i], lo[i], hi[i], method, *order))
        point, lo, hi, method, order = run(y, horizon)
        for i in range(horizon):
            rows.append(("forecast", int(periods.max() + i + 1), None, point[i], lo[i], hi[i], method, *order))
        out = pd.DataFrame(rows, columns=schema.fieldNames()[len(k):])
        for key in reversed(k):
            out.insert(0, key, pdf[key].iloc[0])
        for c in ("p", "d", "q"):
            out[c] = out[c].astype("Int32")
        return out

    if k:
        return spread_groups(series, k).groupBy(*k).applyInPandas(per_key, schema)
    return series.withColumn("_all", F.lit(True)).groupBy("_all").applyInPandas(per_key, schema)
