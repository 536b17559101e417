"""Quality measures against direct counting."""

import re
from collections import Counter

from corpus_rows import documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from surveyframe.llm.quality_rules import apply_quality_rules, clean, line_fault

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é#", " ", "c", " ", " ", "\n", "\t", "\x1c", "\x0b", "|"]), max_size=120).map("".join))
def test_measures_equal_direct_counts(text):
    assert list(clean(text).values())[:6] == measured(text)


def test_bad_lines_go_and_prose_stays():
    body = " ".join(prose(1, 80)) + "."
    found = clean(f"Home | News | About | Contact | Help\n{body}\nAll rights reserved")
    assert found["clean_text"] == body and found["kept"]
    menus = "\n".join(f"Home{i} | News{i} | About{i} | Contact{i}" for i in range(20))
    assert not clean(menus)["kept"]


def test_odd_rows(spark):
    body = " ".join(prose(2, 60)) + "."
    rows = apply_quality_rules(documents(spark, [None, "", body, body])).orderBy("doc_id").collect()
    assert [(r.n_words, r.kept) for r in rows] == [(0, False), (0, False), (60, True), (60, True)]
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_prose_is_not_a_notice():
    prose = [
        "The design in question was drawn by a young engineer from the coast.",
        "She kept a blog in English about the harbour and its boats.",
        "Roll the cookie dough flat and let it rest for an hour.",
        "He asked them to subscribe to nothing and to sign in ink.",
    ]
    notices = [
        "Please sign in to read on.", "Subscribe now for more", "This site uses cookies to work.", "Home | Log in | Help about it",
        "(c) 2019 Example. All rights reserved.", "Enable JavaScript to see this page.", "Read our privacy policy before you go on.",
    ]
    assert [line_fault(line, len(line.split())) for line in prose] == [None] * len(prose)
    assert all(line_fault(line, len(line.split())) for line in notices)
