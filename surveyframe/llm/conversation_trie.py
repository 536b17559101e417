"""Prefix trie of conversations by the Euler-tour technique.

Conversations that begin with the same turns share the nodes of those turns. A node
is told by a 128-bit hash of all turns up to it, a running sum over its
conversation. Every node gives an arc that enters it and one that leaves it; linked
in the order of a walk around the trie, they form one list. Once each arc knows its
place in the list, a running sum along the walk gives what lies below a node: the
difference between leaving and entering it. No step depends on the trie's depth or
on how many conversations or children a node has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.common import written
from surveyframe.llm.running import in_order, items_left, running_totals

PIECES = ["h0", "h1", "h2", "h3"]  # of a turn's hash; sums of 32 bits cannot pass 64
CHUNK_BITS = 12  # of the number of conversations whose ids are joined to one string
ROOT = "root"


def node_key(*parts: Column | str) -> Column:
    return F.md5(F.concat_ws(" ", *parts))


def trie_steps(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and length ``chars`` of every turn's text."""
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    kept = ["conv_id", F.md5(F.to_json(F.struct("role", "text"))).alias("said"), F.length("text").alias("chars"), F.lit(1).alias("one")]
    numbered = running_totals(in_order(spark, turns, ["conv_id", "turn", "role", "text"], kept), ["conv_id"], ["one"])
    hashes = [F.xxhash64(F.lit(i), "total_one", "said") for i in range(2)]
    pieces = [part for h in hashes for part in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    hashed = numbered.select("conv_id", "at", "chars", F.col("total_one").alias("depth"), *(p.alias(n) for p, n in zip(pieces, PIECES)))
    summed = running_totals(written(spark, hashed, "turn-hashes"), ["conv_id"], PIECES)
    above = node_key(F.col("depth") - 1, *(F.col(f"total_{n}") - F.col(n) for n in PIECES))
    return summed.select(
        "conv_id",
        "depth",
        node_key("depth", *(f"total_{n}" for n in PIECES)).alias("node"),
        F.when(F.col("depth") == 1, ROOT).otherwise(above).alias("parent"),
        "chars",
    )


def end_digests(spark: SparkSession, ends: DataFrame) -> DataFrame:
    """``node`` and ``digest``: SHA-256 of the ascending ``conv_id`` of each node in ``ends``, joined by commas.

    Ids are joined to strings of bounded length first; a task then feeds the
    strings of a node to the hash one by one.
    """
    placed = in_order(spark, ends, ["node", "conv_id"], ["node", "conv_id"])
    chunks = placed.groupBy("node", F.shiftright("at", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    schema = pa.schema([("node", pa.string()), ("digest", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"node": n, "digest": h.hexdigest()} for n, h in found], schema=schema)

        current = None
        for batch in batches:
            done = []
            for node, ids in zip(*(batch.column(name).to_pylist() for name in ("node", "ids"))):
                if current and current[0] == node:
                    current[1].update(b"," + ids.encode())
                else:
                    done += [current] if current else []
                    current = node, hashlib.sha256(ids.encode())
            yield rows(done)
        if current:
            yield rows([current])

    return chunks.repartition("node").sortWithinPartitions("node", "chunk").mapInArrow(digest, "node string, digest string")


def families(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``at`` of every node but the root with its parent's ``above`` and ``parent_conv_id``, and its ``number`` among siblings.

    Each parent stands before its children, so that a running sum hands its
    values to all of them, however many they are.
    """
    zero = F.lit(0).cast("long")
    parents = nodes.select("node", zero, "at", "at", "conv_id").toDF("family", "child", "own", "above", "parent_conv_id")
    rows = parents.union(nodes.where("parent IS NOT NULL").select("parent", F.lit(1), "at", zero, zero))
    placed = in_order(spark, rows, ["family", "child", "own"], rows.columns)
    values = ["above", "parent_conv_id", "child"]
    found = running_totals(placed, ["family"], values).where("child = 1")
    return written(spark, found.select("own", *(f"total_{v}" for v in values)).toDF("at", "above", "parent_conv_id", "number"), "families")


def build_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation is its turns in the order of ``turn``, nulls first, then role and
    text; a null role or text is empty, repeated rows are repeated turns, and rows
    without ``conv_id`` are left out. ``conversations`` may name, by ``conv_id``,
    conversations without any turn. The root stands for the empty beginning.

    Returns ``conv_id`` (the least that begins so), ``depth`` (number of turns),
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that begin so),
    ``n_children``, ``n_leaves`` (nodes without children from here on, itself
    included), ``saved_tokens`` (characters that need not be stored again, from here
    on) and ``ends_sha256`` (hash of the ids of conversations that end here). Without
    conversations there are no rows. Further columns are not read.
    """
    steps = written(spark, trie_steps(spark, turns), "trie-steps")
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        empty = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(last, "conv_id", "left_anti")
        last = last.union(empty.select("conv_id", F.lit(ROOT)))
    last = written(spark, last, "conversation-ends")
    counts = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    nodes = steps.groupBy("node", "parent", "depth").agg(*counts, F.max("chars").alias("chars"))
    root = last.agg(*counts).where("n_convs > 0")
    root = root.select(F.lit(ROOT), F.lit(None).cast("string"), F.lit(0).cast("long"), "conv_id", "n_convs", F.lit(0))
    nodes = in_order(spark, nodes.union(root), ["conv_id", "depth"], nodes.columns)

    kin = families(spark, nodes)
    first = kin.groupBy("above").agg(F.min("at").alias("first"), F.count("*").alias("n_children"))
    nodes = nodes.join(first.withColumnRenamed("above", "at"), "at", "left").join(kin.drop("above", "number"), "at", "left")
    nodes = written(spark, nodes.fillna(0, ["n_children"]), "trie-nodes")
    # Arcs 2 * at enter a node, arcs 2 * at + 1 leave it.
    enter = nodes.select(F.col("at") * 2, F.coalesce(F.col("first") * 2, F.col("at") * 2 + 1))
    sibling = kin.select("above", (F.col("number") - 1).alias("number"), F.col("at").alias("sibling"))
    leave = kin.join(sibling, ["above", "number"], "left")
    leave = leave.select(F.col("at") * 2 + 1, F.coalesce(F.col("sibling") * 2, F.col("above") * 2 + 1))
    end = nodes.where("depth = 0").select(F.col("at") * 2 + 1, F.lit(-1).cast("long"))
    left = items_left(spark, enter.union(leave).union(end).toDF("item", "next"))

    gains = nodes.select(
        (F.col("at") * 2).alias("item"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    tour = left.join(gains, "item", "left").fillna(0).select((-F.col("left")).alias("place"), "item", "n_leaves", "saved_tokens")
    sums = ["n_leaves", "saved_tokens"]
    tour = running_totals(in_order(spark, tour, ["place"], ["item", *sums]), [], sums)
    below = tour.groupBy(F.shiftright("item", 1).alias("at")).agg(
        *((F.max(f"total_{s}") - F.min(f"total_{s}") + F.sum(s)).alias(s) for s in sums)
    )
    return (
        nodes.join(below, "at")
        .join(end_digests(spark, last), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *sums,
            F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
