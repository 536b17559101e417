"""Anchor expansion against plain patterns. All personal data here is made up."""

import re

from corpus_rows import documents
from hypothesis import given, settings
from hypothesis import strategies as st

from surveyframe.llm.personal_data import find_personal_data, find_spans, mask


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def digits_of(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits_of(m)) <= 19 and luhn(digits_of(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits_of(m)) <= 15),
}


def plain_spans(text):
    return {k: [m.span() for m in re.finditer(p, text) if holds(m.group())] for k, (p, holds) in PLAIN.items()}


PIECES = ["a", "b.c", "@", "@", ".", "-", " ", "+", "+44 20 7946 0958", "(", ")", "1", "25", "10.0.0.1", "300", "é", "x@y.org",
          "4111 1111 1111 1111", "4111111111111111", "٣", "_", "%", "\n"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_base_spans_equal_plain_patterns(text):
    base, _ = find_spans(text)
    assert base == plain_spans(text)


def test_further_kinds_and_masking():
    text = "see https://ann:pw12@host.example/x and password=abc123xyz, or write to ann@host.example"
    _, more = find_spans(text)
    assert [text[a:b] for a, b in more["url"]] == ["https://ann:pw12@host.example/x"]
    assert [text[a:b] for a, b in more["account"]] == ["abc123xyz"]
    assert mask(text) == "see <url> and password=<account>, or write to <email>"


def test_long_secrets_are_masked_whole():
    token, user = "ey1J." * 200, "u" * 300  # made up
    assert mask(f"token={token} end") == "token=<account> end"
    assert mask(f"see https://{user}:{token}@host.example/x end") == "see <url> end"
    assert mask("password=mytoken: abc123xyz") == "password=mytoken: abc123xyz"
    assert mask("password=my_token: abc123xyz") == "password=my_token: <account>"
    for piece in ("token=", "token_", "secret:x", "https://a:", "account_"):
        assert mask(piece * 100_000) == piece * 100_000


def test_odd_rows(spark):
    long_text = "1" * 200_000 + " a@b.org"
    texts = [None, "", "a@b.org", "a@b.org", long_text]
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_email for r in rows] == [0, 0, 1, 1, 1]
    assert rows[0].spans == rows[1].spans == "" and rows[2].spans == "email:0:7"
    assert find_personal_data(documents(spark, [])).count() == 0
