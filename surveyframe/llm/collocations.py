"""Collocations: phrases of up to four words that occur together more often than apart.

The corpus is a weighted de Bruijn graph per language: nodes are phrases of three
words, and an edge is a phrase of four, which leads from its first three words to
its last three. Only edges are counted. A phrase at the end of a piece of text has
no edge; it is counted as a shorter one. The count of any phrase is then the flow
out of its node: the sum over all counted phrases that start with it.

A phrase can only be frequent if all its neighbouring pairs of words are. A first
pass counts pairs by hash and keeps the frequent ones as bits of a fixed number,
which every task gets. The second pass ends an edge before a pair whose bit is not
set, as at the end of a piece, which joins most of the rare edges into few. Hashes
that meet by chance only let more edges through, so that all counts are exact.

At last, unary paths are compacted: a phrase nearly all of whose flow goes through
one longer phrase is dropped in favour of that one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.llm.common import read_documents, written
from surveyframe.llm.shingles import mixed

WORDS = 4  # of the longest phrases
SIEVE_BITS = 1 << 26  # 8 MB in every task, at every size of the corpus
SIEVE_BLOCK = 1 << 20
KEY_BITS = 40  # of the hash by which pairs are counted; pairs that share one only pass the sieve more easily
TEXTS_AT_ONCE = 512
PAIRS_AT_ONCE = 1 << 22  # pairs combined in a task before they are handed on
BREAK = b"."  # as a word, the end of a piece; no other word can be it
BREAKS = bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9)
STEP = np.uint64(0x9E3779B97F4A7C15)


def hashed_words(langs: list, texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts in a row with a break after each piece, their hashes, where a word is, and its text's number."""
    split = [
        ((text or "").encode().lower().translate(BREAKS).replace(b"\n", b" . ") + b" .").split() for text in texts
    ]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    words = np.empty(lengths.sum(), object)
    words[:] = [word for own in split for word in own]
    hashes = hash_array(words, categorize=False)
    named = np.empty(len(langs), object)
    named[:] = langs
    of_text = np.repeat(np.arange(len(texts)), lengths)
    real = hashes != hash_array(np.array([BREAK], object), categorize=False)[0]
    return words, hashes + hash_array(named, categorize=False)[of_text] * STEP, real, of_text


def pair_keys(hashes: np.ndarray) -> np.ndarray:
    """A hash for every word and its successor (of the same text and piece, or it is not used)."""
    return mixed(hashes[:-1] * STEP + hashes[1:])


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield tuple(column.to_pylist() for column in batch.slice(at, TEXTS_AT_ONCE).columns)


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """The sieve: packed bits, set for the hash of every pair of neighbouring words that occurs ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def combined() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        held, size = [], 0
        for langs, own in slices(batches):
            _, hashes, real, _ = hashed_words(langs, own)
            held.append(pair_keys(hashes)[real[:-1] & real[1:]] % np.uint64(1 << KEY_BITS))
            size += len(held[-1])
            if size >= PAIRS_AT_ONCE:
                yield combined()
                held, size = [], 0
        if held:
            yield combined()

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SIEVE_BLOCK, bool)
        bits[group["bit"].to_numpy() % SIEVE_BLOCK] = True
        return pd.DataFrame({"block": group["bit"][:1] // SIEVE_BLOCK, "bits": [np.packbits(bits).tobytes()]})

    pairs = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = pairs.select(F.pmod("key", F.lit(SIEVE_BITS)).alias("bit")).distinct()
    blocks = bits.groupBy(F.expr(f"bit div {SIEVE_BLOCK}")).applyInPandas(pack, "block long, bits binary").collect()
    sieve = np.zeros((SIEVE_BITS // SIEVE_BLOCK, SIEVE_BLOCK // 8), np.uint8)
    for row in blocks:
        sieve[row.block] = np.frombuffer(row.bits, np.uint8)
    return sieve.ravel()


def longest_phrases(spark: SparkSession, texts: DataFrame, sieve: np.ndarray) -> DataFrame:
    """``lang``, ``phrase`` and number ``n`` of the phrases that start at each word and are as long as the sieve allows."""
    shared = spark.sparkContext.broadcast(sieve)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve = shared.value
        for langs, own in slices(batches):
            words, hashes, real, of_text = hashed_words(langs, own)
            bits = (pair_keys(hashes) % np.uint64(SIEVE_BITS)).astype(np.int64)
            goes_on = real[:-1] & real[1:] & ((sieve[bits >> 3] >> (7 - (bits & 7))) & 1).astype(bool)
            goes_on = np.concatenate([goes_on, np.zeros(WORDS, bool)])
            length, keys, longer = np.ones(len(words), np.int64), mixed(hashes), np.ones(len(words), bool)
            for i in range(WORDS - 1):
                longer = longer & goes_on[i : i + len(words)]
                length += longer
                keys[longer] = mixed(keys[longer] * STEP + hashes[np.flatnonzero(longer) + i + 1])
            starts = np.flatnonzero(real)
            _, first, n = np.unique(keys[starts], return_index=True, return_counts=True)
            first = starts[first]
            phrases = [b" ".join(words[at:end]) for at, end in zip(first.tolist(), (first + length[first]).tolist())]
            columns = [[langs[i] for i in of_text[first].tolist()], pa.array(phrases, pa.binary()).cast(pa.string()), n]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return texts.mapInArrow(cut, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and count ``a`` of every phrase that occurs ``least`` times: the flow of its node."""
    words = F.size(F.split("phrase", " "))
    starts = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), words)).alias("k"))
    starts = starts.select("lang", F.expr("substring_index(phrase, ' ', k)").alias("phrase"), "n")
    return starts.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def cut_scores(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the counts ``l`` and ``r`` of their parts at the cut that holds them together least."""
    size = F.size(F.split("phrase", " "))
    cuts = phrases.where(size > 1).select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
    parts = parts.withColumn("rest", F.expr("substr(phrase, length(head) + 2)"))
    parts = parts.join(phrases.toDF("lang", "head", "l"), ["lang", "head"])
    parts = parts.join(phrases.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Decimals, because the product may pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("worst")
    return parts.groupBy("lang", "phrase", "a").agg(worst).select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")


def passed_through(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases of two words or more, of whose occurrences ``percent`` or more lie inside one longer phrase."""
    words = phrases.select("lang", F.split("phrase", " ").alias("words"), "a").where(F.size("words") > 2)
    sizes = words.select("*", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = sizes.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase"), "a")
    flow = inner.groupBy("lang", "phrase").agg(F.max("a").cast("decimal(20, 0)").alias("through"))
    return phrases.join(flow, ["lang", "phrase"]).where(F.col("through") * 100 >= F.col("a") * F.lit(percent))


def find_collocations(
    spark: SparkSession, docs: DataFrame, least: int = 30, percent: int = 80, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``lang``, ``text``) by how firmly their words belong together.

    A phrase has two to four words of one piece of text; pieces end at ``.,;:!?`` and
    line breaks, words at spaces and tabs, and A-Z count as a-z. It must occur
    ``least`` times. Its score is 2,000,000 times its count ``a`` over the sum of
    the counts ``l`` and ``r`` of its two parts, rounded down, at the cut where
    that is least, the first such cut if several are. Phrases found mostly (by
    ``percent``) inside one longer phrase give way to it.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, the number
    ``n`` of words in the language, and ``score``. Ties go to the more frequent
    phrase, then to the first by bytes. Documents without a language count under
    ``und``; a null text has no words. Repeated rows count each time. Further
    columns are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    edges = written(spark, longest_phrases(spark, texts, frequent_pairs(texts, least)), "phrase-edges")
    phrases = written(spark, phrase_counts(edges, least), "phrases")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))  # every word starts one edge
    scored = cut_scores(phrases).join(passed_through(phrases, percent), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of each language over all documents."""
    return find_collocations(spark, read_documents(spark, folder))
