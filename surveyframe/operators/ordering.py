"""Top-k rows in a stated order without funnelling every task's top-k into one task.

``orderBy(...).limit(n)`` makes each task keep its own first ``n`` rows and
sends all of them to a single final task: ``n`` times the number of tasks. For
large ``n`` over many tasks, :func:`first_rows` first fits a cut on the sort key
from a small random sample (gathered to the driver: a few thousand keys), keeps
only rows at or before the cut, checks that at least ``n`` rows survived, and
sorts those exactly. The result is the exact first ``n`` rows; the sample only
decides how much is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _at_or_before(cols: Sequence[str], cut: Sequence[object]) -> Column:
    """Lexicographic ``(cols) <= cut`` in ascending order with NULLs last."""

    def less(c: Column, v: object) -> Column:
        # NULL sorts last: nothing is after it, every non-NULL is before it.
        return c.isNotNull() if v is None else (c.isNotNull() & (c < F.lit(v)))

    def equal(c: Column, v: object) -> Column:
        return c.eqNullSafe(F.lit(v))

    pred: Column = F.lit(True)
    for c, v in reversed(list(zip(cols, cut))):
        col = F.col(c)
        pred = less(col, v) | (equal(col, v) & pred)
    return pred


def first_rows(df: DataFrame, order: Sequence[str], n: int, sample_size: int = 4 * 4096, seed: int = 42) -> DataFrame:
    """The first ``n`` rows of ``df`` ordered by ``order`` ascending, NULLs last."""
    sort = [F.col(c).asc_nulls_last() for c in order]
    total = df.count()
    if total <= n or n <= 0 or total <= 4 * sample_size:
        return df.orderBy(*sort).limit(n)
    fraction = min(1.0, sample_size / total)
    target = 2.0 * n / total  # aim at a cut holding about 2n rows
    while True:
        sample = df.select(*order).sample(fraction=fraction, seed=seed).orderBy(*sort).collect()
        pos = int(target * len(sample))
        if pos >= len(sample):
            return df.orderBy(*sort).limit(n)
        cut = [sample[pos][c] for c in order]
        kept = df.where(_at_or_before(order, cut))
        if kept.count() >= n:
            return kept.orderBy(*sort).limit(n)
        target *= 2.0


def first_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in a stated order, each column in its own direction, with ``rank`` from 1.

    Spark keeps only ``n`` rows of a group per task before it brings them together.
    """
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)
