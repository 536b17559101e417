"""The toxicity classifier on held-out texts; all texts are made up, with nonsense for insults."""

import random

from corpus_rows import documents, prose
from pyspark.sql import functions as F

from surveyframe.llm.toxicity import document_toxicity, score_toxicity, train_toxicity

INSULTS = ["zorp", "blegging", "blegged"]


def test_held_out_texts(spark, tmp_path):
    draw, texts, toxic = random.Random(3), [], []
    for i in range(900):
        words = prose(i, draw.randrange(5, 60))
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            words[draw.randrange(len(words))] = draw.choice(INSULTS) + draw.choice(["", "!", ","])
        texts.append(" ".join(words))
    texts += [None, "", " . ", "zorp", " ".join(prose(1, 30_000)), " ".join(prose(1, 30_000)) + " Blegging"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, t, "x") for i, t in enumerate(toxic)] + [(3, None, "x"), (None, 1, "x"), (10**6, 1, "x")]
    spark.createDataFrame(labels, "doc_id long, toxic int, text string").write.parquet(f"{tmp_path}/labels.parquet")
    rows = document_toxicity(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    tested = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and r.doc_id < len(toxic)]
    assert len(tested) > 200 and all(predicted == label for predicted, label in tested)
    assert [r.predicted for r in rows[len(toxic) :]] == [0, 0, 0, 1, 0, 1]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_held_out_labels_change_nothing(spark, tmp_path):
    documents(spark, ["zorp a b" if i % 2 else "a b" for i in range(300)]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    first = document_toxicity(spark, str(tmp_path)).orderBy("doc_id").collect()
    turned = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", turned).write.mode("overwrite").parquet(f"{tmp_path}/turned/labels.parquet")
    documents(spark, ["zorp a b" if i % 2 else "a b" for i in range(300)]).write.parquet(f"{tmp_path}/turned/documents.parquet")
    assert document_toxicity(spark, f"{tmp_path}/turned").orderBy("doc_id").collect() == first


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(spark, ["a b", None])
    model = train_toxicity(docs, labels, F.col("toxic"))
    assert [r.predicted for r in score_toxicity(docs, model).collect()] == [0, 0]
    assert score_toxicity(documents(spark, []), model).count() == 0
