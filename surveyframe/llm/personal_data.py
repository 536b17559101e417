"""Finding personal data by anchor expansion.

One Aho-Corasick pass over a text finds the places where personal data can
start or sit: at-signs, plus-signs, digits, web-address schemes and words that
announce an identifier. A small deterministic parser then expands each anchor to
the boundaries of an address or number and validates it. Offsets count code
points, ends are exclusive.

Kinds ``email``, ``ip``, ``card`` and ``phone`` follow fixed patterns, matched
leftmost without overlap; a match that fails its check is dropped. Two repairs
add spans which those patterns lose when numbers stand side by side, and two
further kinds cover web addresses with credentials (``url``) and account
identifiers, keys and passwords after a cue (``account``).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from surveyframe.llm.common import map_texts, read_documents

KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("url", "account")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]++")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Words that announce an identifier, each with the parser of what follows.
CUES = {
    "account": "labelled", "acct": "labelled", "iban": "labelled", "passport": "labelled", "ssn": "labelled",
    "password": "assigned", "passwd": "assigned", "token": "assigned", "secret": "assigned",
    "api_key": "assigned", "apikey": "assigned", "AKIA": "key", "ASIA": "key",
}
SCHEMES = ("http://", "https://", "ftp://")
WORD_END = re.compile(r"[A-Za-z_]*+")
LABELLED = re.compile(r"(?: (?:no\.?|number|nr\.?|id))?[ ]?[:=#]?[ ]?([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
ASSIGNS = re.compile(r"[\"']?[ ]?[:=][ ]?[\"']?")
VALUE = re.compile(r"([^\s\"',;]{6,}+)")
ACCESS_KEY = re.compile(r"([A-Z0-9]{20})(?![A-Za-z0-9])")
USER_URL = re.compile(r"[a-z]++://[^\s/@:\"'<>]++:[^\s/@\"'<>]++@[^\s\"'<>]++")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return total % 10 == 0


def parse_email(text: str, at: int, floor: int) -> tuple[int, int] | None:
    """Expand an at-sign to a whole address that starts at ``floor`` or later."""
    domain = DOMAIN.match(text, at + 1)
    start = at
    while domain and start > floor and text[start - 1] in LOCAL:
        start -= 1
    return (start, domain.end()) if start < at else None


def is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15


def cards_within(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Card numbers inside a longer row of numbers: one whole number, or four groups of four."""
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    found, i = [], 0
    while i < len(groups):
        four = groups[i : i + 4]
        taken = 1 if is_card(text[slice(*groups[i])]) else 0
        if not taken and len(four) == 4 and all(b - a == 4 for a, b in four) and is_card(text[four[0][0] : four[3][1]]):
            taken = 4
        if taken:
            found.append((groups[i][0], groups[i + taken - 1][1]))
        i += taken or 1
    return found


def phone_within(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The longest phone number that starts a longer row of numbers and ends with one of its groups."""
    best, digits = None, 0
    for m in DIGITS.finditer(text, start, end):
        digits += m.end() - m.start()
        if digits > 15:
            break
        if digits >= 9:
            best = (start, m.end())
    return best


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("+", ("plus", 1))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue, parser in CUES.items():
        for form in {cue, cue.capitalize(), cue.upper()} if parser != "key" else {cue}:
            found.add_word(form, (parser, len(form)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> tuple[dict[str, list[tuple[int, int]]], dict[str, list[tuple[int, int]]]]:
    """Spans by kind: those of the fixed patterns, and those that the repairs and further kinds add."""
    base: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    more: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS + EXTRA_KINDS}
    if not text:
        return base, more
    after = dict.fromkeys((*KINDS, *EXTRA_KINDS), 0)  # where the search of each kind goes on
    read = {"labelled": 0, "assigned": 0, "value": 0}  # how far words and values without a find were read
    for last, (anchor, length) in anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= after["ip"]:
                run = IP.match(text, at)
                if run and all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in run.group().split(".")):
                    base["ip"].append(run.span())
                after["ip"] = run.end() if run else DIGITS.match(text, at).end()
            if at >= after["card"]:
                run = NUMBER.match(text, at)
                if run and is_card(run.group()):
                    base["card"].append(run.span())
                elif run and run.end() - at > 19:
                    more["card"] += cards_within(text, *run.span())
                after["card"] = run.end() if run else at + 1
        elif anchor == "email":
            if span := parse_email(text, at, after["email"]):
                base["email"].append(span)
                after["email"] = span[1]
        elif anchor == "plus":
            if at >= after["phone"] and (run := PHONE.match(text, at)):
                if is_phone(run.group()):
                    base["phone"].append(run.span())
                elif span := phone_within(text, *run.span()):
                    more["phone"].append(span)
                after["phone"] = run.end()
        elif anchor == "scheme":
            if at >= after["url"] and (run := USER_URL.match(text, at)):
                more["url"].append(run.span())
                after["url"] = run.end()
        elif at >= after["account"] and not (at and text[at - 1].isalnum()):
            if anchor == "key":
                run = ACCESS_KEY.match(text, at)
            elif last < read[anchor]:  # an earlier cue of the same word had the same text after it
                continue
            else:
                read[anchor] = end = WORD_END.match(text, last + 1).end()
                if anchor == "labelled":
                    run = LABELLED.match(text, end)
                else:
                    sign = ASSIGNS.match(text, end)
                    run = VALUE.match(text, sign.end()) if sign and sign.end() >= read["value"] else None
            if run and any(c.isdigit() for c in run.group(1)):
                more["account"].append(run.span(1))
                after["account"] = run.end()
            elif run and anchor == "assigned":
                read["value"] = run.end()  # no digits up to here, so none in a value that starts within
    return base, more


def listed(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, found in spans.items() for a, b in sorted(found))


def mask(text: str | None, label: Callable[[str], str] = lambda kind: f"<{kind}>") -> str | None:
    """``text`` with every span replaced by a label; overlapping spans are replaced once."""
    base, more = find_spans(text)
    out, done = [], 0
    for a, b, kind in sorted((a, b, k) for spans in (base, more) for k, found in spans.items() for a, b in found):
        if a >= done:
            out += [text[done:a], label(kind)]
        done = max(done, b)
    return "".join([*out, text[done:]]) if out else text


def scan_personal_data(doc_id: int, text: str | None) -> tuple:
    base, more = find_spans(text)
    every = {k: base.get(k, []) + more[k] for k in more}
    digest = hashlib.sha256(listed(base).encode()).hexdigest()
    return (doc_id, *(len(base[k]) for k in KINDS), digest, listed(every))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text in ``docs`` (``doc_id``, ``text``), one row per input row.

    A null or empty text has no spans. Repeated rows give repeated results and
    further columns of ``docs`` are not read. Counts and ``base_sha256`` cover
    the fixed patterns, ``spans`` everything found. No shuffle: each row is
    scanned where it is read.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        lambda: scan_personal_data,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_documents(spark, folder))
