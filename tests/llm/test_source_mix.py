"""The source mix: targets by repeated resharing, budgets kept, reruns equal."""

from collections import defaultdict

import pytest
from corpus_rows import documents, prose

from surveyframe.llm.source_mix import mix_sources, mixed_documents


def reshared(sizes):
    """Targets by giving the excess over three times a source to the others until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    targets, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    return targets


def test_targets_and_taken_words(spark):
    sources = ["hot"] * 600 + ["b"] * 150 + ["a"] * 40 + [None] * 60 + ["z"] * 3
    texts = [" ".join(prose(i, 5 + i % 30)) for i in range(len(sources))]
    texts[3], texts[4] = None, ""
    docs = documents(spark, texts, sources)
    rows = mix_sources(spark, docs).collect()
    assert len(rows) == len(sources)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split())
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        sizes[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
    targets = reshared(sizes)
    for r in rows:
        assert r.source_size == sizes[sources[r.doc_id]]
        assert r.target == pytest.approx(targets[sources[r.doc_id]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 35
    assert sorted(map(tuple, mix_sources(spark, docs.repartition(5)).collect())) == sorted(map(tuple, rows))
    assert mixed_documents(spark, docs).count() == sum(r.copies for r in rows)


@pytest.mark.parametrize("texts", [[], [None], ["", None], ["one"]])
def test_tiny_tables(spark, texts):
    rows = mix_sources(spark, documents(spark, texts)).collect()
    assert [r.taken for r in rows] == [len((t or "").split()) for t in texts]
