"""Toxicity: logistic regression over hashed word pairs, fitted by FTRL-proximal.

Features of a text are its distinct words and their first letters, pairs of
neighbouring words and pairs with one word between them (skip-grams), each as a
64-bit hash. Every feature has
its own learning rate, which falls as it is seen more, and an L1 penalty keeps all
weights at zero but those with enough evidence. What is left is a few hundred
weights, small enough to send to every task.

The model is fitted on a bounded sample of labelled texts in one task; labels of
held-out documents are never read. It scores every document from its text alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.common import ROWS_AT_ONCE, map_batches, read_documents
from surveyframe.llm.ordinal_classifier import logistic, rated_texts
from surveyframe.llm.shingles import mixed

MAX_LABELLED = 12_000  # labelled texts used for fitting, chosen by hash
EPOCHS = 3
COUNTED_BITS = 24
RATE, DAMPING = 2.0, 1.0  # scale of the learning rates, and how late they start to fall
L1, L2 = 8.0, 0.1
TOXIC_FROM = 0.7  # score from which a text is called toxic
MARKS = b".,;:!?\"'()[]{}<>*_#"
TO_SPACES = bytes.maketrans(MARKS, b" " * len(MARKS))
STEMS = (4,)  # bytes of a word's start that are features too, so that its inflections share weight
NEXT, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the hashed features that have one, sorted by hash, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        of_text, hashes = text_features(texts)
        scores = np.full(len(texts), self.bias)
        if len(self.features):
            starts = np.zeros(1 << 16, bool)
            starts[self.features >> np.uint64(48)] = True
            near = np.flatnonzero(starts[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(self.features, hashes[near]), len(self.features) - 1)
            hit = self.features[at] == hashes[near]
            found = np.unique(np.stack([of_text[near[hit]], at[hit]]), axis=1)
            np.add.at(scores, found[0], self.weights[found[1]])
        return logistic(scores)


def hashed(words: list[bytes]) -> np.ndarray:
    flat = np.empty(len(words), object)
    flat[:] = words
    return hash_array(flat, categorize=False)


def text_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and the hash of each feature in it, repeats included."""
    split = [(text or "").lower().encode().translate(TO_SPACES).split() for text in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    words = [word for own in split for word in own]
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, of_text = hashed(words), np.repeat(np.arange(len(texts)), lengths)
    out = [(of_text, hashes), *((of_text, mixed(hashed([word[:n] for word in words]))) for n in STEMS)]
    for gap, factor in ((1, NEXT), (2, SKIP)):
        within = of_text[:-gap] == of_text[gap:]
        out.append((of_text[:-gap][within], mixed(hashes[:-gap] * factor + hashes[gap:])[within]))
    return np.concatenate([texts for texts, _ in out]), np.concatenate([own for _, own in out])


def feature_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The distinct features of each text."""
    of_text, hashes = text_features(texts)
    order = np.argsort(of_text, kind="stable")
    each = np.split(hashes[order], np.searchsorted(of_text[order], np.arange(1, len(texts))))
    return [np.unique(own) for own in each]


def fit_ftrl(hashed: Sequence[np.ndarray], toxic: Sequence[int]) -> ToxicityModel:
    """Fit to texts, given as their distinct features, in the stated order.

    Without texts there is no evidence for any; all are then called clean.
    """
    if not len(hashed):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -35.0)
    # A text moves a feature without weight by less than 1, so rare features could never get past the penalty.
    # Texts are counted by the first bits of the hash, which may keep a rare feature but drops no other.
    texts = np.zeros(1 << COUNTED_BITS, np.uint32)
    shift = np.uint64(64 - COUNTED_BITS)
    for own in hashed:
        texts[own >> shift] += 1
    hashed = [own[texts[own >> shift] * float(EPOCHS) > L1] for own in hashed]
    features, places = np.unique(np.concatenate(hashed), return_inverse=True)
    places = np.split(places + 1, np.cumsum([len(own) for own in hashed])[:-1])
    pull, seen = np.zeros(len(features) + 1), np.zeros(len(features) + 1)  # the first is the bias, in every text

    def weights(at: np.ndarray | slice) -> np.ndarray:
        beyond = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - L1, 0)
        return -beyond / ((DAMPING + np.sqrt(seen[at])) / RATE + L2)

    for _ in range(EPOCHS):
        for own, label in zip(places, toxic):
            at = np.concatenate([[0], own])
            current = weights(at)
            slope = float(logistic(current.sum()) - label)
            grown = seen[at] + slope * slope
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(seen[at])) / RATE * current
            seen[at] = grown
    final = weights(slice(None))
    used = np.flatnonzero(final[1:])
    return ToxicityModel(features[used], final[1:][used], float(final[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic: Column, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the model to at most ``max_labelled`` documents; ``toxic`` is 1, 0 or null (not used) for a row of ``labels``."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(order=mixed(rows["doc_id"].to_numpy().astype(np.uint64)))
        rows = rows.sort_values(["order", "grade", "text"])
        texts = rows["text"].tolist()
        hashed = [own for at in range(0, len(texts), ROWS_AT_ONCE) for own in feature_sets(texts[at : at + ROWS_AT_ONCE])]
        model = fit_ftrl(hashed, rows["grade"].tolist())
        # A row without effect carries the bias even if no feature has a weight.
        found = {"feature": np.append(model.features.view(np.int64), 0), "weight": np.append(model.weights, 0)}
        return pd.DataFrame(found).assign(bias=model.bias)

    sample = rated_texts(docs, labels, toxic, max_labelled)
    rows = sample.groupBy().applyInPandas(fit, "feature long, weight double, bias double").toPandas()
    if rows.empty:
        return fit_ftrl([], [])
    features = rows["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return ToxicityModel(features[order], rows["weight"].to_numpy()[order], float(rows["bias"][0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = TOXIC_FROM) -> DataFrame:
    """``doc_id``, ``score`` (probability of being toxic) and ``predicted`` (1 from ``least``) of every row of ``docs``.

    A null text counts as empty. Repeated rows give repeated results; further
    columns are not read. No shuffle.
    """

    def score(doc_ids: list, texts: list) -> list[tuple]:
        return [(i, p, int(p >= least)) for i, p in zip(doc_ids, model.probabilities(texts).tolist())]

    return map_batches(docs.select("doc_id", "text"), lambda: score, "doc_id long, score double, predicted int")


def held_out() -> Column:
    """Whether a document's label is kept for testing: a third of all, by checksum of the id; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model fitted to labelled ones that are not held out."""
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = train_toxicity(docs, labels, F.when(~held_out(), F.col("toxic")))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
