"""All stages over a small folder of made-up documents."""

import corpus_pipeline
from corpus_rows import prose


def test_stages(spark, tmp_path):
    clean = [" ".join(prose(i, 60)) for i in range(40)]
    bad = ["free casino winner " * 20 + " ".join(prose(100 + i, 5)) for i in range(40)]
    texts = clean + bad + clean[:5] + [None, ""]
    rows = [(i, t, "en", "web" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(i, int(i < 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert name == corpus_pipeline.STAGES[-1][0] or out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), out.schema)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert set(range(40)) <= kept["quality classifier"] and not kept["quality classifier"] & set(range(40, 80))
    assert set(range(40)) <= kept["near-duplicates"]
    assert docs.columns == ["doc_id", "n_tokens", "token_ids"]
