"""Near-duplicate documents by HyperMinHash.

Every text becomes a set of five-word shingles and 256 compressed registers (see
``shingles``). Texts with equal sets form one class. Bands of registers bring
similar classes together; an estimate from the registers, corrected for chance
collisions, drops pairs that are clearly too far apart, and the full shingle sets
confirm the rest.

Bands of 7 registers, 36 of them, miss a pair at similarity 0.85 once in about a
million. Shuffled per document are its registers and band keys; texts move only
for documents that share a band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.common import map_batches, read_documents, written
from surveyframe.llm.components import banded_components, shared_bands
from surveyframe.llm.shingles import BUCKETS, band_keys, estimated_similarity, registers, shingle_sets

BANDS, BAND_ROWS = 36, 7
BLOCK = 512  # texts, on average, in each of the two blocks compared at once
BLOCK_CHARS = 4_000_000  # characters, on average, in such a block
COLUMNS = 4096  # shingles counted at once in such a comparison
DEVIATIONS = 5  # standard errors below the threshold from which an estimate rules a pair out


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, digest of the shingle set and registers of every text."""

    def sketch(doc_ids: list, texts: list) -> list[tuple]:
        return [
            (
                i,
                len(own),
                hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None,
                registers(own).tobytes() if len(own) else None,
            )
            for i, own in zip(doc_ids, shingle_sets(texts))
        ]

    return map_batches(
        docs.select("doc_id", "text"), lambda: sketch, "doc_id long, n_shingles long, digest binary, registers binary"
    )


def band_rows(classes: DataFrame) -> DataFrame:
    """``key`` and ``id`` of every band of ``classes`` (``doc_id``, ``registers``)."""

    def cut(doc_ids: list, packed: list) -> list[tuple]:
        keys = band_keys(np.frombuffer(b"".join(packed), np.uint16).reshape(-1, BUCKETS), BANDS, BAND_ROWS)
        return [(key, i) for i, own in zip(doc_ids, keys.tolist()) for key in own]

    return map_batches(classes.select("doc_id", "registers"), lambda: cut, "key long, id long")


def close_sketches(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and registers allow a similarity of ``percent``.

    The margin below it covers the error of the estimate, which is larger for
    small sets, so that no similar pair is lost.
    """

    def near(a: list, b: list, n: list, m: list, left: list, right: list) -> list[tuple]:
        sizes = np.array([n, m], float)
        as_rows = [np.frombuffer(b"".join(x), np.uint16).reshape(-1, BUCKETS) for x in (left, right)]
        goal = percent / 100
        error = np.sqrt(goal * (1 - goal) * (1 / BUCKETS + 1 / sizes.min(0)))
        held = estimated_similarity(*as_rows, *sizes) >= goal - DEVIATIONS * error
        held &= 100 * sizes.min(0) >= percent * sizes.max(0)
        return [(a[i], b[i]) for i in np.flatnonzero(held)]

    return map_batches(pairs, lambda: near, "a long, b long")


def similar_texts(pairs: DataFrame, percent: int, sets_of: Callable = shingle_sets) -> DataFrame:
    """Pairs (``a``, ``b``, ``text_a``, ``text_b``) whose full sets, as ``sets_of`` makes them, reach the similarity."""

    def similar(a: list, b: list, left: list, right: list) -> list[tuple]:
        texts = list(dict.fromkeys(left + right))
        sets = dict(zip(texts, sets_of(texts)))
        out = []
        for i, j, x, y in zip(a, b, left, right):
            both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                out.append((i, j))
        return out

    return map_batches(pairs, lambda: similar, "a long, b long")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two different sets, as products of their membership matrix, some columns at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        member = np.zeros((len(sets), COLUMNS), np.float32)
        member[owner[low:high], column[low:high] - start] = 1
        common += member @ member.T
    return common.astype(np.int64)


def links_in_blocks(groups: DataFrame, percent: int, sets_of: Callable = shingle_sets) -> DataFrame:
    """Links between components inside each key of ``groups`` (``key``, ``id``, ``component``, ``text``).

    The ids of a key are dealt into blocks, as many as its number of texts and their
    length ask for, and every two blocks meet in one task, so that all pairs are
    compared on their full sets but only links leave the task: for each id one to
    every other component.
    """
    sizes = groups.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("chars") / BLOCK_CHARS)).cast("int")
    groups = groups.select("key", "id", "component", "text").join(sizes, "key")
    dealt = groups.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    dealt = dealt.withColumn("other", F.explode(others)).select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "component", "text"
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, component = group["id"].to_numpy(), group["component"].to_numpy()
        sets = sets_of(group["text"].tolist())
        common, sizes = common_shingles(sets), np.array([len(own) for own in sets])
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        linked &= component[:, None] != component
        found = [
            (ids[x], ids[partners[at]])
            for x in np.flatnonzero(linked.any(1))
            for partners in [np.flatnonzero(linked[x])]
            for at in np.unique(component[partners], return_index=True)[1]
        ]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("key", "i", "j").applyInPandas(compare, "a long, b long")


def find_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85) -> DataFrame:
    """Component of every row of ``docs`` (``doc_id``, ``text``) under links of at least ``percent`` similarity.

    Similarity is the Jaccard similarity of the texts' sets of five-word
    shingles. Returns ``doc_id``, ``n_shingles``, ``component_id`` (least doc_id
    reachable over links) and ``kept`` (the document is that one). Texts that are
    null, empty or without words are linked with nothing. Rows that repeat a
    doc_id are each judged by their own text. Further columns are not read.
    """
    sketches = written(spark, sketch_texts(docs), "sketches")
    classes = sketches.where("digest IS NOT NULL").groupBy("digest")
    classes = written(spark, classes.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "classes")
    firsts = sketches.join(classes.select(F.col("id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    bands = shared_bands(spark, written(spark, band_rows(firsts), "bands"))
    members = bands.select("id").distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text IS NOT NULL")
    texts = written(
        spark,
        texts.join(members, "id", "left_semi").join(
            firsts.select(F.col("doc_id").alias("id"), "n_shingles", "registers"), "id"
        ),
        "members",
    )

    def beside(pairs: DataFrame, side: str, *columns: str) -> DataFrame:
        own = texts.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))
        return pairs.join(own, side)

    def confirm(pairs: DataFrame) -> DataFrame:
        sized = beside(beside(pairs, "a", "n_shingles", "registers"), "b", "n_shingles", "registers")
        sized = sized.select("a", "b", "n_shingles_a", "n_shingles_b", "registers_a", "registers_b")
        near = beside(beside(close_sketches(sized, percent), "b", "text"), "a", "text")
        return similar_texts(near.select("a", "b", "text_a", "text_b"), percent).distinct()

    def compare_wide(groups: DataFrame) -> DataFrame:
        return written(spark, links_in_blocks(groups.join(texts.select("id", "text"), "id"), percent), "wide-links")

    found = banded_components(spark, bands, confirm, compare_wide)
    moved = classes.join(found, "id", "left").where("copies > 1 OR component < id")
    moved = moved.select("digest", F.coalesce("component", "id").alias("component"))
    return sketches.join(moved, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return find_near_duplicates(spark, read_documents(spark, folder))
