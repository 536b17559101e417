"""Small document tables for the corpus tests; all texts are made up."""

import random

WORDS = "river stone garden winter letter market window bridge music doctor forest silver paper engine island".split()


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words)]


def documents(spark, texts, sources=None):
    """Documents with ids from 0, and further columns whose names clash with those that operators use."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, text, source, 7, "x") for i, (text, source) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, key string")


def components(n: int, links) -> list[int]:
    """Least index reachable from each of ``n`` over ``links``."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root
