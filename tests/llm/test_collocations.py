"""Collocations against counting every phrase of every piece."""

import random
import re
from collections import Counter

import pytest
from corpus_rows import documents

from surveyframe.llm.collocations import find_collocations


def by_counting(rows, least, percent, top):
    """All columns of the result, from plain counts of all phrases."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang, own = lang or "und", counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            found = [w for w in re.split("[ \t]+", piece) if w]
            words[lang] += len(found)
            own.update(tuple(found[i : i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    out = []
    for lang, own in counts.items():
        scored = []
        frequent = [p for p in own if len(p) > 1 and own[p] >= least]
        for p in frequent:
            inside = [q for q in frequent if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if any(100 * own[q] >= percent * own[p] for q in inside):
                continue
            cuts = [(2_000_000 * own[p] // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = ["River", "river", "é", "É", "a", "b", "of", "the", "x#", "New", "york", "city", "\x1d"]
    texts = []
    for i in range(120):
        words = [draw.choice(vocabulary) + draw.choice(["", "", "", " ", "\t", ",", ".", "\n", "\r\v"]) for _ in range(150)]
        texts.append(" ".join(words) + draw.choice([" new york city hall", " one two three four five six", ""]))
    texts += [None, "", " \n. ", "a", "rare words only here", "a b " * 20_000, texts[0], texts[0]]
    return [(["en", "de", None, "und"][i % 4], text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("least, top", [(30, 2000), (5, 12)])
def test_equal_to_counting(spark, rows, least, top):
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string")
    found = find_collocations(spark, docs.repartition(3), least, 80, top).collect()
    assert sorted(map(tuple, found)) == by_counting(rows, least, 80, top)


def test_empty_table(spark):
    docs = documents(spark, []).selectExpr("*", "source AS lang")
    assert find_collocations(spark, docs).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert find_collocations(spark, docs).count() == 0
