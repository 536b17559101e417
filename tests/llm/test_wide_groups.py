"""Large groups of texts that are alike are compared in blocks, with the links that all pairs would give."""

import random

from surveyframe.llm import near_duplicates


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_blocks_find_every_link_between_components(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(70):  # made-up variants of one text, from nearly equal to rather different
        words = list(base)
        for at in draw.sample(range(120), draw.randrange(0, 6)):
            words[at] = f"x{i}-{at}"
        texts.append(" ".join(words))
    rows = [(1, 70, i, i % 60, text) for i, text in enumerate(texts)]
    groups = spark.createDataFrame(rows, "key long, n long, id long, component long, text string")

    sets = [shingles(text) for text in texts]
    expected = {
        (i, j % 60)
        for i in range(70)
        for j in range(70)
        if i % 60 != j % 60 and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    }
    found = near_duplicates.links_in_blocks(groups, 85).collect()
    assert {(row.a, row.b % 60) for row in found} == expected
    assert 0 < len(expected) < 70 * 59
