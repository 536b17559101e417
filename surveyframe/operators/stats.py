"""Descriptive statistics: quantiles, summaries, correlation, histograms, density, box plots.

Quantiles are exact, interpolating linearly between order statistics (as
pandas and DuckDB's ``quantile_cont``). Spark's ``percentile`` keeps one buffer
entry per distinct value in the final task, which is fine for ages, years or
pay recorded to the penny but not for a column whose distinct values grow with
the data. :func:`column_quantiles` therefore estimates each column's distinct
count first and, above a bound, finds the order statistics with a distributed
rank search instead (:func:`distributed_quantiles`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.functions.columns import half_even


def quantiles(c: Column | str, probs: Sequence[float], exact: bool = True) -> Column:
    """Array of quantiles of a column (NULLs ignored)."""
    col = F.col(c) if isinstance(c, str) else c
    if exact:
        return F.percentile(col, F.array(*[F.lit(float(p)) for p in probs]))
    return F.percentile_approx(col, F.array(*[F.lit(float(p)) for p in probs]), 100_000)


# Above this many distinct values a column's quantiles are found by rank search.
MAX_BUFFERED_DISTINCT = 1_000_000


def distributed_quantiles(df: DataFrame, column: str, probs: Sequence[float], buckets: int = 256) -> list[float | None]:
    """Exact quantiles without holding every distinct value in one task.

    Values are counted per distinct value (combined map-side), split into
    ranges at approximate quantiles, and only the few ranges that hold the
    wanted order statistics are sorted, each in its own task.
    """
    by_value = (
        df.select(F.col(column).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy("_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    head = by_value.agg(
        F.sum("_c").alias("n"),
        F.percentile_approx("_v", [i / buckets for i in range(1, buckets)], 10_000).alias("cuts"),
    ).first()
    n = int(head["n"] or 0)
    if n == 0:
        return [None for _ in probs]
    splits = sorted({float("-inf"), float("inf"), *[float(c) for c in head["cuts"] or []]})
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(by_value)
    totals = sorted((r["_b"], int(r["t"])) for r in bucketed.groupBy("_b").agg(F.sum("_c").alias("t")).collect())
    starts, acc = {}, 0
    for b, t in totals:
        starts[b] = acc
        acc += t
    ranks = sorted({r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    wanted: dict[int, float] = {}
    by_bucket: dict[float, list[int]] = {}
    for r in ranks:
        b = max(b for b, _ in totals if starts[b] <= r)
        by_bucket.setdefault(b, []).append(r - starts[b])
    w = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = bucketed.where(F.col("_b").isin(list(by_bucket))).select("_b", "_v", "_c", F.sum("_c").over(w).alias("_cum"))
    local = F.lit(False)
    for b, rs in by_bucket.items():
        for r in rs:
            local = local | ((F.col("_b") == b) & (F.col("_cum") - F.col("_c") <= r) & (F.col("_cum") > r))
    for row in cum.where(local).collect():
        for r in by_bucket[row["_b"]]:
            if row["_cum"] - row["_c"] <= r < row["_cum"]:
                wanted[starts[row["_b"]] + r] = float(row["_v"])
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo, hi = wanted[math.floor(pos)], wanted[math.ceil(pos)]
        out.append(lo + (pos - math.floor(pos)) * (hi - lo))
    return out


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], max_buffered: int = MAX_BUFFERED_DISTINCT
) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns: one buffered aggregate for low-cardinality columns,
    a distributed rank search for the others."""
    cols = list(columns)
    if not cols:
        return {}
    sizes = df.agg(*[F.approx_count_distinct(c).alias(c) for c in cols]).first()
    small = [c for c in cols if (sizes[c] or 0) <= max_buffered]
    out: dict[str, list[float | None]] = {}
    if small:
        row = df.agg(*[quantiles(c, probs).alias(c) for c in small]).first()
        for c in small:
            out[c] = list(row[c]) if row[c] is not None else [None for _ in probs]
    for c in cols:
        if c not in out:
            out[c] = distributed_quantiles(df, c, probs)
    return out


def quantile_row(df: DataFrame, column: str, probs: dict[str, float]) -> DataFrame:
    """One row with one column per named quantile."""
    names = list(probs)
    q = df.agg(quantiles(column, [probs[n] for n in names]).alias("_q"))
    return q.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def describe_numeric(df: DataFrame, columns: Sequence[str], places: int | None = 2) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max per column (one aggregate plus the quartiles)."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"n__{c}"),
            F.avg(c).alias(f"mean__{c}"),
            F.stddev_samp(c).alias(f"sd__{c}"),
            F.min(c).alias(f"min__{c}"),
            F.max(c).alias(f"max__{c}"),
        ]
    agg = df.agg(*aggs)
    q = column_quantiles(df, columns, [0.25, 0.5, 0.75])

    def r(x: Column) -> Column:
        return half_even(x, places) if places is not None else x

    def lit(v: float | None) -> Column:
        return F.lit(v).cast("double")

    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("variable"),
                F.col(f"n__{c}").alias("n"),
                r(F.col(f"mean__{c}")).alias("mean"),
                r(F.when(F.col(f"n__{c}") >= 2, F.col(f"sd__{c}"))).alias("sd"),
                r(F.col(f"min__{c}").cast("double")).alias("min"),
                r(lit(q[c][0])).alias("p25"),
                r(lit(q[c][1])).alias("p50"),
                r(lit(q[c][2])).alias("p75"),
                r(F.col(f"max__{c}").cast("double")).alias("max"),
            )
            for c in columns
        ]
    )
    return agg.select(F.inline(rows))


def tail_diagnostics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coverage, mean, median, p95, p99, max and a top-coding flag per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.count(c).alias(f"n__{c}"), F.avg(c).alias(f"mean__{c}"), F.max(c).alias(f"max__{c}")]
    agg = df.agg(*aggs)
    q = column_quantiles(df, columns, [0.5, 0.95, 0.99])
    rows = []
    for c in columns:
        med, p95, p99 = (F.lit(v).cast("double") for v in q[c])
        mx = F.col(f"max__{c}")
        rows.append(
            F.struct(
                F.lit(c).alias("variable"),
                F.when(F.col("_rows") > 0, F.col(f"n__{c}") * 100.0 / F.col("_rows")).alias("coverage_pct"),
                F.col(f"mean__{c}").alias("mean"),
                med.alias("median"),
                p95.alias("p95"),
                p99.alias("p99"),
                mx.alias("max"),
                (F.abs(p99 - mx) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(mx)).alias("top_coded"),
            )
        )
    return agg.select(F.inline(F.array(*rows)))


def trim_bounds(df: DataFrame, column: str, lower: float | None, upper: float) -> tuple[float | None, float | None]:
    """The ``lower`` and ``upper`` quantiles of a column's non-NULL values.

    They are fitted statistics: two numbers gathered from one aggregate.
    """
    probs = [upper] if lower is None else [lower, upper]
    q = column_quantiles(df, [column], probs)[column]
    if q[0] is None:
        return None, None
    return (None, q[0]) if lower is None else (q[0], q[1])


def trim_condition(
    column: str,
    lo: float | None,
    hi: float | None,
    above: float | None = None,
    inclusive: bool = True,
) -> Column:
    """Predicate keeping values within fitted bounds (see :func:`trim_by_quantile`)."""
    x = F.col(column)
    if hi is None:
        return F.lit(False)
    if above is not None:
        return (x > above) & (x < hi)
    if inclusive:
        cond = x <= hi
        return cond if lo is None else cond & (x >= lo)
    cond = x < hi
    return cond if lo is None else cond & (x > lo)


def trim_by_quantile(
    df: DataFrame,
    column: str,
    lower: float | None = None,
    upper: float = 0.99,
    above: float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Rows whose value lies within quantile bounds taken over all non-NULL values.

    ``lower=None`` keeps values up to the upper bound. ``above`` adds a strict
    lower limit (such as 0) and makes the upper bound strict, the positive-pay
    variant. Rows with a NULL value drop out.
    """
    lo, hi = trim_bounds(df, column, lower, upper)
    return df.where(trim_condition(column, lo, hi, above, inclusive))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, each on rows where both are present.

    One aggregate computes all pairwise moments; a constant column or fewer than
    two rows gives NULL rather than a division error.
    """
    aggs = []
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i:]]
    for x, y in pairs:
        key = f"{x}__{y}"
        aggs += [
            F.regr_count(F.col(y).cast("double"), F.col(x).cast("double")).alias(f"n__{key}"),
            F.regr_sxy(F.col(y).cast("double"), F.col(x).cast("double")).alias(f"sxy__{key}"),
            F.regr_sxx(F.col(y).cast("double"), F.col(x).cast("double")).alias(f"sxx__{key}"),
            F.regr_syy(F.col(y).cast("double"), F.col(x).cast("double")).alias(f"syy__{key}"),
        ]
    agg = df.agg(*aggs)
    rows = []
    for x, y in pairs:
        key = f"{x}__{y}"
        n = F.coalesce(F.col(f"n__{key}"), F.lit(0)).cast("bigint")
        denom = F.sqrt(F.col(f"sxx__{key}") * F.col(f"syy__{key}"))
        corr = F.when((n >= 2) & (F.col(f"sxx__{key}") > 0) & (F.col(f"syy__{key}") > 0), F.try_divide(F.col(f"sxy__{key}"), denom))
        corr = F.when(F.lit(x == y) & corr.isNotNull(), F.lit(1.0)).otherwise(corr)
        rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), n.alias("pair_rows"), corr.alias("corr")))
        if x != y:
            rows.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), n.alias("pair_rows"), corr.alias("corr")))
    return agg.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, column: str, bins: int, summary: Column, summary_name: str) -> DataFrame:
    """Equal-width bins from min to max, the last closed on both ends, with empty bins.

    The range is fitted first (one small aggregate); values are then binned by
    arithmetic and counted with a partial aggregate, so each task ships at most
    ``bins`` rows to the shuffle. A zero range puts every row in bin 1.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("_v"))
    stats = values.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), summary.alias("s")).first()
    spark = df.sparkSession
    schema = f"bin int, lo double, hi double, rows bigint, {summary_name} double"
    if stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / bins
    if hi == lo:
        bin_expr = F.lit(1)
    else:
        bin_expr = F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.lit(stats["s"]).cast("double").alias(summary_name),
    )


def density_curve(df: DataFrame, column: str, points: int = 200, hist_bins: int = 40) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, bandwidth ``sd * n^(-1/5)``.

    Values are first counted by distinct value; each distinct value then adds
    its weighted kernel at the ``points`` grid positions (an explode of a
    constant-size array), and a partial aggregate sums per grid point. The work
    grows with the distinct values times a constant, never with pairs of rows.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("_v"))
    st = values.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("_v").alias("s"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
    ).first()
    spark = df.sparkSession
    schema = "point int, x double, density double, count_scale double"
    n = int(st["n"])
    if n == 0:
        return spark.createDataFrame([], schema)
    lo, hi, s = float(st["lo"]), float(st["hi"]), st["s"]
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    x = F.lit(lo) + (F.col("point") - 1) * F.lit(step)
    if s is None or s == 0 or math.isnan(s):
        return grid.select("point", x.alias("x"), F.lit(None).cast("double").alias("density"), F.lit(None).cast("double").alias("count_scale"))
    h = float(s) * n ** -0.2
    sums = (
        values.groupBy("_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .select("_v", "_c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
        .select("point", (F.col("_c") * F.exp(-0.5 * F.pow((x - F.col("_v")) / F.lit(h), 2))).alias("_k"))
        .groupBy("point")
        .agg(F.sum("_k").alias("_sum"))
    )
    density = F.col("_sum") / F.lit(h * math.sqrt(2 * math.pi) * n)
    return grid.join(sums, "point", "left").select(
        "point",
        x.alias("x"),
        density.alias("density"),
        (density * F.lit(n * (hi - lo) / hist_bins)).alias("count_scale"),
    )


def box_stats(values: DataFrame, column: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    v = values.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("_v"))
    n = v.count()
    quartiles = column_quantiles(v, ["_v"], [0.25, 0.5, 0.75])["_v"]
    spark = values.sparkSession
    schema = "n bigint, q1 double, median double, q3 double, whisker_low double, whisker_high double, outliers bigint"
    if quartiles[0] is None:
        return spark.createDataFrame([(n, None, None, None, None, None, 0)], schema)
    q1, med, q3 = (float(x) for x in quartiles)
    lf, hf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    w = v.agg(
        F.min(F.when(F.col("_v") >= lf, F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("_v") <= hf, F.col("_v"))).alias("hi"),
    ).first()
    return v.agg(F.count_if((F.col("_v") < w["lo"]) | (F.col("_v") > w["hi"])).alias("outliers")).select(
        F.lit(n).cast("bigint").alias("n"),
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.lit(w["lo"]).cast("double").alias("whisker_low"),
        F.lit(w["hi"]).cast("double").alias("whisker_high"),
        "outliers",
    )


def weighted_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, weight: str, shares: dict[str, float]
) -> DataFrame:
    """Exact weighted quantiles of ``value`` per group: one row of ``keys``, ``rows`` and a column per name in ``shares``.

    A quantile is the least value at which rows up to it hold that share of the
    group's weight, so it occurs in the group. Rows are first combined to one per
    distinct value, and only these are ordered; a share short by less than one part
    in a billion, as sums of weights may be, counts as reached. Values must not be
    null and weights must be positive.
    """
    values = df.groupBy(*keys, value).agg(F.count("*").alias("_rows"), F.sum(weight).alias("_weight"))
    so_far = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = F.sum("_weight").over(so_far) / F.sum("_weight").over(whole)
    return (
        values.withColumn("_held", held)
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("rows"),
            *(F.min(F.when(F.col("_held") >= share * (1 - 1e-9), F.col(value))).alias(name) for name, share in shares.items()),
        )
    )
