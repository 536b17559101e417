"""Rates, shares and wide tables over grouped microdata.

Rates are computed from integer counts (sum of a 0/1 flag over a row count), so
they do not depend on summation order. Windows and pivots run only after the
aggregate, over a handful of rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rate_by(df: DataFrame, keys: Sequence[Column | str], flag: Column, scale: float = 100.0) -> DataFrame:
    """``rows`` and ``scale`` times the mean of a 0/1 flag per key; rows with a NULL key drop out."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    out = df
    for k in key_cols:
        out = out.where(k.isNotNull())
    return out.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(flag) * scale / F.count(F.lit(1))).alias("rate"),
    )


def weighted_rate_by(
    df: DataFrame, keys: Sequence[Column | str], flag: Column, weight: Column, scale: float = 100.0
) -> DataFrame:
    """Unweighted and weighted rate of a 0/1 flag per key; rows with a NULL key drop out.

    ``rows`` and ``rate`` count every row; ``weighted_rows``, ``weight_total``
    and ``weighted_rate`` use only rows whose weight is present and positive,
    so a missing or zero weight never divides by zero. Both are one partial
    aggregate, so a hot key costs one combined row per task.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    out = df
    for k in key_cols:
        out = out.where(k.isNotNull())
    w = F.when(weight > 0, weight)
    total = F.sum(w)
    return out.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(flag) * scale / F.count(F.lit(1))).alias("rate"),
        F.count(w).alias("weighted_rows"),
        total.alias("weight_total"),
        F.when(total > 0, F.sum(w * flag) * scale / total).alias("weighted_rate"),
    )


def share_within(
    df: DataFrame,
    group: str,
    category: str,
    zero_fill: bool = False,
    max_categories: int = 10_000,
    weight: Column | None = None,
) -> DataFrame:
    """Count and percent share of each category within each group.

    With ``zero_fill`` every category seen in any group appears in every group
    present, with count 0. The category list is gathered from the aggregate
    (it is a code list, refused beyond ``max_categories``) and each group's
    rows are completed from it.

    With ``weight``, also ``weight_total`` (sum of positive weights) and
    ``weighted_percent``, the category's share of the group's weight; rows
    without a positive weight count only in ``count``.
    """
    aggs = [F.count(F.lit(1)).alias("count")]
    if weight is not None:
        aggs.append(F.sum(F.when(weight > 0, weight)).alias("weight_total"))
    counts = df.groupBy(group, category).agg(*aggs)
    if zero_fill:
        cats = [r[0] for r in counts.select(category).distinct().limit(max_categories + 1).collect()]
        if len(cats) > max_categories:
            raise ValueError(f"{category} has more than {max_categories} values; not a code column")
        grid = counts.select(group).distinct().select(
            group, F.explode(F.array(*[F.lit(c) for c in cats]).cast(f"array<{dict(counts.dtypes)[category]}>")).alias(category)
        )
        filled = [F.coalesce("count", F.lit(0)).cast("bigint").alias("count")]
        if weight is not None:
            filled.append(F.coalesce("weight_total", F.lit(0.0)).alias("weight_total"))
        counts = grid.join(counts, [group, category], "left").select(group, category, *filled)
    by_group = Window.partitionBy(group)
    out = [group, category, "count", (F.col("count") * 100.0 / F.sum("count").over(by_group)).alias("percent")]
    if weight is not None:
        group_weight = F.sum("weight_total").over(by_group)
        out += [
            F.coalesce("weight_total", F.lit(0.0)).alias("weight_total"),
            F.when(group_weight > 0, F.coalesce("weight_total", F.lit(0.0)) * 100.0 / group_weight).alias("weighted_percent"),
        ]
    return counts.select(*out)


def top_categories(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` commonest non-NULL values of a column, ties to the smaller value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc(column))
        .limit(k)
        .select(column)
    )


def keep_top_categories(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """Rows whose category is among the ``k`` commonest overall (a semi join with a k-row table)."""
    return df.join(F.broadcast(top_categories(df, column, k)), column, "left_semi")


def pivot_wide(df: DataFrame, row: str, col: str, value: str, values: Sequence, names: Sequence[str]) -> DataFrame:
    """Long to wide with known pivot values, so Spark skips the job that finds them."""
    wide = df.groupBy(row).pivot(col, list(values)).agg(F.first(value))
    return wide.select(row, *[F.col(str(v)).alias(n) for v, n in zip(values, names)])
