"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` with all documents that its predecessor
kept and returns a DataFrame, which is written as Parquet and read again as the
next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyframe.llm import byte_pairs, line_dedup, near_duplicates, ordinal_classifier, source_mix
from surveyframe.llm.common import read_documents, tokenizer_path, written


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = ordinal_classifier.score_texts(docs, ordinal_classifier.document_model(spark, docs, folder))
    rejected = written(spark, scores.where("NOT kept").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier one."""
    return line_dedup.remove_lines(docs, line_dedup.find_repeated_lines(spark, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = near_duplicates.find_near_duplicates(spark, docs, percent=80)
    copies = written(spark, groups.where("NOT kept").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return source_mix.mixed_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode_texts(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_clean),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
