"""Connected components of links, and of rows that share band keys."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.common import written
from surveyframe.operators.joins import small_side

WIDE_KEY = 8  # ids above which a key's pairs are compared in blocks and not written out

EARLY_STEPS = 2  # of the union-finds whose result only tells which pairs need no comparison
MAX_BROADCAST_KEYS = 1_000_000  # three numbers each


def connected_components(spark: SparkSession, links: DataFrame, steps: int | None = None) -> DataFrame:
    """``id`` and ``component`` (its least reachable id) of every id in ``links`` (``a``, ``b``).

    Distributed union-find: in every step each id hands its larger neighbours,
    then its smaller ones, to the least id it knows, until each id points
    straight at the least of its component. Steps grow with the logarithm of the
    graph's width. Each step aggregates before it joins, so an id with very many
    links is combined map-side, and ends in a written table.

    With ``steps``, it ends after that many: every id in ``links`` but those that are
    their own component then has one it can reach, not always the least.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    for step in count():
        edges = written(spark, edges, "links")
        if step == steps:
            return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(lowest).distinct()


def shared_bands(spark: SparkSession, bands: DataFrame) -> DataFrame:
    """Rows of ``bands`` (``key``, ``id``) whose key several ids share, with the key's least and greatest id.

    Most keys belong to one id. The shared ones are found first, so that the bands
    themselves are shuffled only if those are too many to be sent to every task.
    """
    ends = bands.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    ends = small_side(written(spark, ends, "shared-keys"), MAX_BROADCAST_KEYS)
    return written(spark, bands.join(ends, "key"), "shared-bands")


def banded_components(
    spark: SparkSession,
    shared: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    compare_wide: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Components of ids under confirmed links between ids that share a key of ``shared`` (see ``shared_bands``).

    ``confirm`` takes distinct pairs (``a`` < ``b``) and returns those that hold.
    Writing out all pairs of a key would take quadratic space, so the first round
    tries every id only with the least and the greatest id of its keys, which
    joins most of a group. The second tries ids outside their key's main component
    with one random member of it per key, so that an id meets many members over
    its keys. The last tries every pair that can still join two components: the
    ids left outside, with all ids of that key in other components. No link that
    could change a component is left out.

    A group of many ids that are alike, but mostly not enough to be linked, leaves
    a quadratic number of pairs to that last round. ``compare_wide`` therefore takes
    all keys but the smallest, with the rows of ``divided``, and returns their links
    between components without writing the pairs out.
    """
    pairs = shared.where("id > low").select(F.col("low").alias("a"), F.col("id").alias("b"))
    pairs = pairs.union(shared.where("id > low AND id < high").select("id", "high")).distinct()
    links = written(spark, confirm(pairs), "confirmed")
    found = connected_components(spark, links, EARLY_STEPS)

    split = divided(spark, shared, found)
    drawn = split.where("component = main").groupBy("key").agg(F.min_by("id", F.xxhash64("key", "id")).alias("drawn"))
    more = split.where("component <> main").join(drawn, "key")
    more = more.select(F.least("id", "drawn").alias("a"), F.greatest("id", "drawn").alias("b")).distinct()
    tried = written(spark, pairs.union(more.join(pairs, ["a", "b"], "left_anti")), "tried")
    links = written(spark, links.union(confirm(tried.join(pairs, ["a", "b"], "left_anti"))), "confirmed")
    found = connected_components(spark, links, EARLY_STEPS)

    split = divided(spark, shared, found)
    sized = split.join(split.groupBy("key").agg(F.count("*").alias("n")), "key")
    links = links.union(compare_wide(sized.where(F.col("n") > WIDE_KEY).drop("n")))
    split = sized.where(F.col("n") <= WIDE_KEY).drop("n")
    outside = split.where("component <> main").select("key", F.col("id").alias("x"), F.col("component").alias("own"))
    rest = outside.join(split, "key").where("component <> own AND (component = main OR x < id)")
    rest = rest.select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()
    return connected_components(spark, links.union(confirm(rest.join(tried, ["a", "b"], "left_anti"))))


def divided(spark: SparkSession, shared: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of keys whose ids lie in several components, with their own and the key's ``main`` (largest) component."""
    placed = shared.select("key", "id").join(found, "id", "left")
    placed = placed.select("key", "id", F.coalesce("component", "id").alias("component"))
    main = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = main.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")
    )
    return written(spark, placed.join(main.where("parts > 1").drop("parts"), "key"), "split-bands")
