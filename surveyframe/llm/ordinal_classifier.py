"""Quality classifier for graded ratings: ordinal regression on hashed text.

All grades share one weight per text feature; ordered thresholds cut the score
into grades (cumulative-link model). The result is an expected grade and the
probability of reaching the top grade, on which documents are selected.

Features are the distinct words of a text and their stems, hashed, and a few coarse measures of
its make-up (repetition, markup, capitals). The model is fitted on a bounded
sample of rated texts and scores every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.common import map_batches, read_documents

MAX_RATED = 12_000  # rated texts used for fitting, chosen by hash
MAX_FEATURES = 3_000  # features with a weight: those that tell grades apart most clearly
MIN_EVIDENCE = 4  # standard errors by which the grades of a feature's texts must differ from the mean
STEPS, RATE, PENALTY = 200, 0.1, 1e-5
STEMS = (4, 6)  # bytes of a word's start that are features too, so that its inflections share weight
EDGES = b".,;:!?\"'()[]"
MARKUP = b"#*$%&|<>!"


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of hashed features (sorted) and the ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, hashed: Sequence[np.ndarray]) -> np.ndarray:
        """Probability of each grade above the lowest or better, a row per text."""
        scores = np.zeros(len(hashed))
        if len(self.features):
            for i, own in enumerate(hashed):
                at = np.minimum(np.searchsorted(self.features, own), len(self.features) - 1)
                scores[i] = self.weights[at[self.features[at] == own]].sum()
        return logistic(scores[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def traits(raw: bytes, words: list[bytes]) -> list[bytes]:
    """Coarse measures of a text as pseudo-words, which no real word equals."""
    n = len(words)
    marks = len(raw) - len(raw.translate(None, MARKUP))
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [
        b" distinct %d" % (10 * len(set(words)) // max(n, 1)),
        b" marks %d" % min(5, 10 * marks // max(n, 1)),
        b" capitals %d" % min(5, 10 * capitals // max(len(raw), 1)),
        b" length %d" % min(4, n.bit_length() // 2),
    ]


def text_features(texts: Sequence[str | None]) -> list[np.ndarray]:
    """Hashed features of each text; a null text has those of an empty one."""
    found = []
    for text in texts:
        raw = (text or "").encode()
        words = raw.split()
        plain = {word.strip(EDGES).lower() for word in set(words)}
        stems = {b"%s " % word[:n] for word in plain for n in STEMS if len(word) > n}
        found.append([*plain, *stems, *traits(raw, words)])
    flat = np.empty(sum(map(len, found)), object)
    flat[:] = [word for own in found for word in own]
    hashed = hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    return np.split(hashed, np.cumsum([len(own) for own in found])[:-1]) if found else []


def fit_ordinal(hashed: Sequence[np.ndarray], grades: Sequence[int], n_grades: int) -> OrdinalModel:
    """Fit weights and thresholds by likelihood with a squared penalty on weights.

    Only features that tell grades apart get a weight; the many others would add
    up to noise in long texts.

    Without rated texts there is no evidence against any, and all reach the top grade.
    """
    if not len(grades):
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.full(n_grades - 1, -35.0))
    grades = np.asarray(grades)
    texts = np.repeat(np.arange(len(hashed)), [len(own) for own in hashed])
    features, place, held = np.unique(np.concatenate(hashed), return_inverse=True, return_counts=True)
    told = np.bincount(place, grades[texts]) - held * grades.mean()
    evidence = np.abs(told) / np.sqrt(held) / max(grades.std(), 1e-9)
    best = np.sort(evidence)[-MAX_FEATURES:][0]
    used = (evidence >= max(best, MIN_EVIDENCE))[place]
    texts, place = texts[used], place[used]
    kept, place = np.unique(place, return_inverse=True)
    seen = np.cumsum(np.bincount(grades, minlength=n_grades)[::-1])[::-1][1:] / len(grades)
    seen = np.clip(seen, 1e-3, 1 - 1e-3)
    thresholds = np.sort(-np.log(seen / (1 - seen)))
    # Parameters: weights, the first threshold, logarithms of the gaps to the next ones.
    values = np.concatenate([np.zeros(len(kept)), thresholds[:1], np.log(np.diff(thresholds) + 1e-3)])
    mean, spread, rows = np.zeros_like(values), np.zeros_like(values), np.arange(len(grades))

    def cuts() -> np.ndarray:
        return values[len(kept)] + np.concatenate([[0], np.cumsum(np.exp(values[len(kept) + 1 :]))])

    for step in range(1, STEPS + 1):
        scores = np.bincount(texts, values[place], len(grades))
        reach = np.ones((len(grades), n_grades + 1))  # probability of each grade or better, then 0
        reach[:, 1:-1], reach[:, -1] = logistic(scores[:, None] - cuts()), 0
        upper, lower = reach[rows, grades], reach[rows, grades + 1]
        slope = 1 - upper - lower  # of the log-likelihood along the score
        likelihood = np.maximum(upper - lower, 1e-12)
        along = np.zeros((len(grades), n_grades + 1))
        along[rows, grades] -= upper * (1 - upper) / likelihood
        along[rows, grades + 1] += lower * (1 - lower) / likelihood
        along = along[:, 1:-1].mean(0)
        gaps = np.exp(values[len(kept) + 1 :]) * np.cumsum(along[::-1])[::-1][1:]
        gradient = np.concatenate([np.bincount(place, slope[texts], len(kept)) / len(grades), [along.sum()], gaps])
        gradient[: len(kept)] -= PENALTY * values[: len(kept)]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(features[kept], values[: len(kept)], cuts())


def rated_texts(docs: DataFrame, labels: DataFrame, grade: Column, max_rated: int = MAX_RATED) -> DataFrame:
    """``text`` and ``grade`` of at most ``max_rated`` documents with a grade, chosen by hash of their id."""
    rated = labels.select("doc_id", grade.cast("int").alias("grade")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rated)  # so small enough to broadcast
    return docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select("doc_id", "text", "grade")


def train_classifier(docs: DataFrame, labels: DataFrame, grade: Column, n_grades: int) -> OrdinalModel:
    """Fit the model on a bounded sample; only that sample's hashed features reach this process."""

    def hashes(doc_ids: list, texts: list, grades: list) -> list[tuple]:
        return [(i, own.tobytes(), g) for i, own, g in zip(doc_ids, text_features(texts), grades)]

    sample = map_batches(rated_texts(docs, labels, grade), lambda: hashes, "doc_id long, hashed binary, grade int")
    rows = sorted((row.doc_id, bytes(row.hashed), row.grade) for row in sample.toLocalIterator())
    return fit_ordinal([np.frombuffer(own, np.uint64) for _, own, _ in rows], [g for *_, g in rows], n_grades)


def score_texts(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """Expected grade, probability of the top grade and verdict of every row of ``docs`` (``doc_id``, ``text``).

    A document is kept if that probability is at least ``least``. A null text
    counts as empty. Repeated rows give repeated results; further columns are not
    read. No shuffle.
    """

    def score(doc_ids: list, texts: list) -> list[tuple]:
        tails = model.tails(text_features(texts))
        rows = zip(doc_ids, tails.sum(1).tolist(), tails[:, -1].tolist())
        return [(i, grade, top, top >= least) for i, grade, top in rows]

    return map_batches(
        docs.select("doc_id", "text"),
        lambda: score,
        "doc_id long, expected_grade double, top_probability double, kept boolean",
    )


def document_grade() -> Column:
    """Grade of a labelled document: 0 for low quality, 1 for toxic text of good quality, 2 for clean text."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def document_model(spark: SparkSession, docs: DataFrame, folder: str) -> OrdinalModel:
    return train_classifier(docs, spark.read.parquet(f"{folder}/labels.parquet"), document_grade(), 3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document with a model fitted to the labelled ones."""
    docs = read_documents(spark, folder)
    return score_texts(docs, document_model(spark, docs, folder))
