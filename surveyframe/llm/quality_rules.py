"""Line-first cleaning: drop lines that break a rule, then documents that lose too much.

Web text mixes prose with menus, notices and fragments. Every line is judged
first; what remains is the cleaned text. A document is kept if it passes the
whole-text limits and still holds enough of its words after cleaning.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from surveyframe.llm.common import map_texts, read_documents

SYMBOLS = re.compile(r"[#*$%&|<>]")
SYMBOL_BYTES = b"#*$%&|<>"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE_END = (".", "!", "?", "…", ":", ";", "。", "！", "？", '."', '!"', '?"', ".)", ".”", "?”", "!”", ".»")
SEPARATORS = re.compile(r" [|»›>•·] ")
# Phrases that only notices hold, and requests to the reader, which open a line or a sentence there.
NOTICES = re.compile(
    r"\b(?:all rights reserved|terms of (?:use|service)|privacy policy|lorem ipsum|licensed under|released under the|"
    r"skip to (?:main )?content|(?:uses?|accept|allow|enable|manage|our) (?:all )?cookies|cookie (?:policy|settings|notice)|"
    r"(?:enable|requires?|disabled?) javascript|javascript (?:is|must be) (?:disabled|required|enabled))\b|"
    r"(?:^|[.!?:|»›>•·]) *(?:please |click here to )?(?:sign in|log in|subscribe)\b",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Rules:
    """Limits of the cleaning; shares are of words."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_symbols: float = 0.25  # symbols per word of a line
    short_line_words: int = 3  # lines up to this length need a sentence end
    notice_words: int = 40  # notices stand in lines up to this length
    max_exclaimed: float = 0.5  # share of a line's words that end in an exclamation mark
    max_lost: float = 0.5  # share of a document's words in removed lines


def line_fault(line: str, words: int, rules: Rules = Rules()) -> str | None:
    """The rule that a line breaks: ``symbols``, ``shouting``, ``navigation``, ``notice`` or ``fragment``."""
    if not words:
        return None
    if len(SYMBOLS.findall(line)) > rules.max_line_symbols * words:
        return "navigation" if SEPARATORS.search(line) else "symbols"
    if words > 3 and line.count("!") > rules.max_exclaimed * words:
        return "shouting"
    if len(SEPARATORS.findall(line)) >= 3 and 3 * len(SEPARATORS.findall(line)) >= words // 2:
        return "navigation"
    if words <= rules.notice_words and NOTICES.search(line):
        return "notice"
    if words <= rules.short_line_words and not line.rstrip().endswith(SENTENCE_END):
        return "fragment"
    return None


def repeated_words(words: list) -> int:
    """Words that lie in a three-word window which occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, covered = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def clean(text: str | None, rules: Rules = Rules()) -> dict:
    """Measures, cleaned text and verdict of one text; null counts as empty."""
    lines = (text or "").split("\n")
    split = [line.encode().split() for line in lines]
    words = [w for line in split for w in line]
    filled = [line for line, own in zip(lines, split) if own]
    faults = [line_fault(line, len(own), rules) for line, own in zip(lines, split)]
    lost = sum(len(own) for own, fault in zip(split, faults) if fault)
    repeats = repeated_words(words)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeated_percent * len(words)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(map((text or "").count, SYMBOL_BYTES.decode())),
        "n_dup_lines": len(filled) - len(set(filled)),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": not failed and lost <= rules.max_lost * len(words),
        "n_lines": len(filled),
        "n_removed_lines": sum(map(bool, faults)),
        "lost_words": lost,
        "clean_text": "\n".join(line for line, fault in zip(lines, faults) if not fault),
    }


OUTPUT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, n_lines long, n_removed_lines long, lost_words long, clean_text string"
)


def apply_quality_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Measures, verdict and cleaned text of every row of ``docs`` (``doc_id``, ``text``).

    One row per input row, repeated rows included; a null or empty text has no
    words and is not kept. Further columns are not read. No shuffle.
    """

    def measure(doc_id: int, text: str | None) -> tuple:
        return (doc_id, *clean(text, rules).values())

    return map_texts(docs.select("doc_id", "text"), lambda: measure, f"doc_id long, {OUTPUT}")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, without the cleaned text."""
    return apply_quality_rules(read_documents(spark, folder)).drop("clean_text")
