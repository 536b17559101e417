"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables (regions, code labels) hold a few dozen rows; anything far
# larger is joined by shuffle instead of being copied to every executor.
MAX_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap on a
    large table too; beyond the bound the join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
