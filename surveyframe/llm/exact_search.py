"""Exact top-k search by inner product over integer vectors.

Exhaustive term-at-a-time accumulation: candidates are cut into blocks and each
block is inverted, so that every dimension (term) has its postings, the rows that
are not zero there and their values. A block of queries walks over its own terms
and scatters the weighted postings into a dense array of scores. A partition
selection picks each query's best rows of the block, and a ranked merge over
blocks gives the result. Every query meets every candidate; the work grows with
their product, memory with the block sizes only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.llm.common import written

CANDIDATE_BLOCK = 4096  # vectors in a block, on average
QUERY_BLOCK = 1024
QUERY_SLICE = 64  # queries whose scores are held at once
LAST = -np.iinfo(np.int64).max
PACKED = "block int, ids binary, vectors binary"


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with each component x as floor(scale * x); only vectors whose components are all finite."""
    usable = F.col(vector_column).isNotNull() & F.col(id_column).isNotNull() & ~F.exists(
        vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(usable).select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector"))


def packed_blocks(vectors: DataFrame, size: int, rows: int) -> DataFrame:
    """Vectors gathered into about equal blocks, one row of raw arrays for each."""
    blocks = max(1, math.ceil(rows / size))

    def pack(table: pa.Table) -> pa.Table:
        lists = table.column("vector").to_pylist()
        width = max(map(len, lists))
        dense = np.zeros((len(lists), width), np.int64)  # shorter vectors end in zeros
        for row, values in zip(dense, lists):
            row[: len(values)] = values
        ids = table.column("id").to_numpy().astype(np.int64)
        order = np.argsort(ids, kind="stable")
        columns = [[table.column("block")[0].as_py()], [ids[order].tobytes()], [dense[order].tobytes()]]
        kinds = (pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["block", "ids", "vectors"])

    blocked = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return blocked.groupBy("block").applyInArrow(pack, PACKED)


def accumulate(queries: np.ndarray, postings: list[tuple[int, np.ndarray, np.ndarray]], rows: int) -> np.ndarray:
    """Scores of all ``rows`` candidates (first axis) for each query, one term after the other."""
    scores = np.zeros((rows, len(queries)), queries.dtype)
    added = np.empty_like(scores)
    for term, held, values in postings:
        weights = queries[:, term]
        if len(held) == rows:
            scores += np.multiply(values[:, None], weights, out=added)
        elif weights.any():
            scores[held] += np.multiply(values[:, None], weights, out=added[: len(held)])
    return scores


def best_of_block(queries: tuple, candidates: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of each query's ``k`` best in one block, ties to the smaller id."""
    (query_ids, query_rows), (ids, rows) = queries, candidates
    width = min(query_rows.shape[1], rows.shape[1])
    largest = float(np.abs(query_rows).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    if largest < 2**31:  # no sum can leave 32 bits, which take half the time
        query_rows, rows = query_rows.astype(np.int32), rows.astype(np.int32)
    postings = [(t, held, rows[held, t]) for t in range(width) if len(held := np.flatnonzero(rows[:, t]))]
    out = []
    for at in range(0, len(query_ids), QUERY_SLICE):
        own = query_ids[at : at + QUERY_SLICE]
        scores = accumulate(query_rows[at : at + QUERY_SLICE], postings, len(ids)).T
        # Candidates stand in order of their id, so position breaks ties; a query's own row comes last of all.
        order = scores.astype(np.int64) * len(ids) - np.arange(len(ids))
        order[own[:, None] == ids] = LAST
        top = np.argpartition(-order, k - 1, axis=1)[:, :k] if k < len(ids) else np.tile(np.arange(len(ids)), (len(own), 1))
        found = np.take_along_axis(order, top, 1) != LAST
        q, _ = np.nonzero(found)
        out.append((own[q], ids[top[found]], scores[q, top[found]]))
    return tuple(np.concatenate(part) for part in zip(*out))


def search(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, without the query's own id.

    Both frames have ``id`` and ``vector`` (array of long). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. A query
    with fewer candidates has fewer rows. Scores must fit into 64 bits.
    """
    queries, candidates = written(spark, queries, "queries"), written(spark, candidates, "candidates")
    left = written(spark, packed_blocks(queries, QUERY_BLOCK, queries.count()), "query-blocks")
    right = written(spark, packed_blocks(candidates, CANDIDATE_BLOCK, candidates.count()), "candidate-blocks")
    # Each query block meets each candidate block in a group of two rows.
    asked, held = ([row.block for row in side.select("block").collect()] for side in (left, right))
    left = left.withColumnRenamed("block", "asked").withColumn("held", F.explode(F.lit(held).cast("array<int>")))
    right = right.withColumnRenamed("block", "held").withColumn("asked", F.explode(F.lit(asked).cast("array<int>")))

    def arrays(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(packed.column("ids")[0].as_py(), np.int64)
        return ids, np.frombuffer(packed.column("vectors")[0].as_py(), np.int64).reshape(len(ids), -1)

    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = best_of_block(arrays(queries), arrays(candidates), k)
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    meetings = left.groupBy("asked", "held").cogroup(right.groupBy("asked", "held"))
    found = meetings.applyInArrow(meet, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth vector."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", 64)
    return search(spark, vectors.where("id % 20 = 0"), vectors, 20)
