"""Running totals over rows in a stated order, and ranks in linked lists, with groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.llm.common import written

PART_BITS = 33  # monotonically_increasing_id holds a row's number in its partition in the lower 33 bits
BLOCK_BITS = 17  # of the numbers that meet in one task when a list is shortened


def in_order(spark: SparkSession, df: DataFrame, order: Sequence[str], keep: Sequence) -> DataFrame:
    """The columns ``keep`` of ``df`` with a number ``at`` that rises in the stated order, written once."""
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(spark, rows.select(*keep, F.monotonically_increasing_id().alias("at")), "in-order")


def running_totals(ordered: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``ordered`` with ``total_x`` for each column x of ``values``: its sum over the rows of its keys so far.

    ``ordered`` comes from ``in_order`` by ``keys`` first. Each range of the order
    is summed on its own, so a group of any size is spread over many tasks; what
    came before is added afterwards, for at most one group in each range.
    """
    rows = ordered.withColumn("range", F.shiftright("at", PART_BITS))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("range", *keys).agg(*(F.sum(x).alias(f"before_{x}") for x in values))
    earlier = sums.select("range", *keys, *(F.sum(f"before_{x}").over(before).alias(f"before_{x}") for x in values))
    earlier = earlier.where(F.col(f"before_{values[0]}").isNotNull())  # as many rows as ranges at most
    so_far = Window.partitionBy("range", *keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(F.broadcast(earlier), ["range", *keys], "left").select(
        *ordered.columns,
        *((F.sum(x).over(so_far) + F.coalesce(f"before_{x}", F.lit(0))).alias(f"total_{x}") for x in values),
    )


def shorten(rows: pd.DataFrame) -> pd.DataFrame:
    """For one block of a linked list: each item's first predecessor inside the block, and its distance from it."""
    rows = rows.sort_values("item", ignore_index=True)
    items, following = rows["item"].to_numpy(), rows["next"].to_numpy()
    place = np.minimum(np.searchsorted(items, following), len(items) - 1)
    inside = np.flatnonzero(items[place] == following)
    head, distance = np.arange(len(items)), np.zeros(len(items), np.int64)
    head[place[inside]], distance[place[inside]] = inside, 1
    while True:  # every step doubles the distance looked back
        further = head[head]
        if (further == head).all():
            break
        distance, head = distance + distance[head], further
    last = np.ones(len(items), bool)
    last[inside] = False
    return pd.DataFrame({"item": items, "next": following, "head": items[head], "distance": distance, "last": last})


def items_left(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``item`` and ``left``, the number of items from it to the end of its list, itself included.

    ``links`` has ``item`` (unique, not negative) and ``next``, -1 for the end of a list.
    Items whose numbers are close are first joined to runs, block by block; then
    each run adds up what its successors hold, looking twice as far in every step.
    """
    block = F.shiftright("item", BLOCK_BITS)
    found = links.groupBy(block).applyInPandas(shorten, "item long, next long, head long, distance long, last boolean")
    found = written(spark, found, "runs")
    runs = found.where("last").select(F.col("head").alias("run"), "next", (F.col("distance") + 1).alias("left"))
    runs = written(spark, runs, "run-links")
    while not runs.where("next >= 0").isEmpty():
        ahead = runs.toDF("next", "after", "more")
        joined = runs.join(ahead, "next", "left")
        left = F.col("left") + F.coalesce("more", F.lit(0))
        runs = written(spark, joined.select("run", F.coalesce("after", F.lit(-1)).alias("next"), left.alias("left")), "run-links")
    return found.join(runs.select(F.col("run").alias("head"), "left"), "head").select(
        "item", (F.col("left") - F.col("distance")).alias("left")
    )
