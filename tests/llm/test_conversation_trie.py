"""The conversation trie against one built turn by turn; all chats are made up."""

import hashlib
import random

import pytest

from surveyframe.llm import running
from surveyframe.llm.conversation_trie import build_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string, node int"


def by_walking(turns, extra=()):
    """Every node's row, from all beginnings of all conversations."""
    talks = {c: [] for c in extra}
    for c, turn, role, text, *_ in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((role, text) for *_, role, text in sorted(own)) for c, own in talks.items()}
    members = {}
    for c, own in talks.items():
        for d in range(len(own) + 1):
            members.setdefault(own[:d], []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(own) if talks[c] == node)
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("block_bits", [17, 3])
def test_equal_to_walking(spark, monkeypatch, block_bits):
    monkeypatch.setattr(running, "BLOCK_BITS", block_bits)
    draw, turns = random.Random(1), []
    for c in range(0, 240, 2):
        says = ["hello", "é" * 3, None, ""] if c % 3 else ["hello"]
        for turn in range(draw.randrange(1, 7)):
            turns.append((c, turn, draw.choice(["user", "user", None]), draw.choice(says), "x", 1))
    turns += [(1000, None, "user", "b", "x", 1), (1000, None, "user", "a", "x", 1), (1000, 0, "user", "c", "x", 1)]
    turns += [(1001, i, "user", "again and again", "x", 1) for i in range(60)] + [(None, 1, "user", "lost", "x", 1)]
    turns += [turns[0], turns[0], (-5, 0, None, "long " * 40_000, "x", 1)]
    df = spark.createDataFrame(turns, COLUMNS).repartition(5)
    rows = build_trie(spark, df, spark.createDataFrame([(2001,), (2000,), (0,), (None,)], "conv_id long"))
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == by_walking(turns, (2000, 2001))


def test_without_turns(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert build_trie(spark, none).count() == 0
    only = build_trie(spark, none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(7, 0, None, 1, 0, 1, 0)]
    assert only[0].ends_sha256 == hashlib.sha256(b"7").hexdigest()
