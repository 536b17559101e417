"""Reproducible hash sampling of exactly ``min(n, rows)`` rows.

Each row's rank key is the hex MD5 of ``seed:id1:id2...``; the sample is the
``n`` rows with the smallest keys. The result depends only on the data, never
on partitioning or task order.

A plain ``orderBy(key).limit(n)`` would have every task send its own top ``n``
to one final task, which is ``n`` times the task count rows. Because MD5 keys
are uniform, a cut on the key's leading 32 bits can be fitted first: one
aggregate counts rows under a geometric ladder of cuts, the smallest cut holding
at least ``n`` rows is kept, and only rows under it (at most about 1.25 ``n``)
are sorted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = 1 << 32
# Cuts at 0.8^k of the key space, down to a few keys per cut.
_LADDER = tuple(sorted({max(1, int(_SPACE * 0.8**k)) for k in range(0, 100)}))


def sample_key(seed: int, ids: Sequence[Column | str]) -> Column:
    """Lowercase hex MD5 of ``'<seed>:' + id1 + ':' + id2 ...``."""
    parts = [F.lit(str(seed))] + [(F.col(c) if isinstance(c, str) else c).cast("string") for c in ids]
    return F.md5(F.concat_ws(":", *parts))


def hashed_sample(
    df: DataFrame,
    n: int,
    ids: Sequence[str],
    seed: int = 42,
    key_name: str = "sample_key",
) -> DataFrame:
    """The ``n`` rows with the smallest seeded hash key, ties broken by the id columns."""
    keyed = df.withColumn(key_name, sample_key(seed, ids))
    prefix = F.conv(F.substring(F.col(key_name), 1, 8), 16, 10).cast("bigint")
    keyed = keyed.withColumn("_prefix", prefix)
    order = [F.col(key_name)] + [F.col(c).asc_nulls_last() for c in ids]
    counts = keyed.agg(*[F.count_if(F.col("_prefix") < c).alias(f"c{i}") for i, c in enumerate(_LADDER)]).first()
    chosen = next((c for i, c in enumerate(_LADDER) if counts[f"c{i}"] >= n), None)
    if chosen is None or chosen >= _SPACE:
        return keyed.orderBy(*order).limit(n).drop("_prefix")
    return keyed.where(F.col("_prefix") < chosen).orderBy(*order).limit(n).drop("_prefix")
