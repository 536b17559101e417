"""Typed conversions and small derived columns over raw survey text.

The raw extracts deliver every value as text with several spellings of
"missing", outer whitespace, trailing ``.0`` on whole numbers and packed dates.
These helpers turn such text into SQL values without ever raising under ANSI
mode: bad input becomes NULL.

Each conversion exists twice: ``sql_*`` returns Spark SQL text over any SQL
expression, and the plain function wraps it as a Column over a column name.
Wide projections (a 500-column extract, a 24-column mapping) are built from the
SQL text in a single ``selectExpr`` call, which keeps plan construction cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw spellings of a missing value, matched exactly (case-sensitive, untrimmed).
MISSING_TOKENS: tuple[str, ...] = ("NA", "N/A", "NULL", "NaN", "")

# A plain decimal or exponent number, optionally signed, within outer whitespace.
_NUMBER_SQL = r"(?U)^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*\\z"

# Outer whitespace, Unicode-aware so tabs and no-break spaces go too. Written
# with doubled backslashes because Spark SQL string literals unescape them.
_OUTER_SPACE_SQL = r"(?U)^\\s+|\\s+$"

# Up to eight digits, and one trailing ``.0`` that is not part of them.
_PACKED_DATE_SQL = r"^([0-9]{1,8})([.]0)?\\z"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(values: Iterable[str]) -> str:
    return "(" + ", ".join(sql_string(v) for v in values) + ")"


def sql_null_token(expr: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """NULL where the text equals one of the missing-value tokens."""
    return f"CASE WHEN {expr} IN {sql_in(tokens)} THEN NULL ELSE {expr} END"


def sql_is_trimmed(text: str) -> str:
    """Whether visible ASCII characters begin and end the text, which then has no outer whitespace.

    This test is many times faster than a search for whitespace, which few values have.
    """
    return f"({text} BETWEEN '!' AND '~~' AND right({text}, 1) BETWEEN '!' AND '~')"


def sql_trim(text: str) -> str:
    return f"regexp_replace({text}, '{_OUTER_SPACE_SQL}', '')"


def sql_to_number(expr: str) -> str:
    """Double from trimmed text of a plain decimal or exponent number, else NULL.

    ``try_cast`` alone would accept ``1d``, ``NaN`` and ``Infinity``; the regex
    guard keeps those (and thousands separators) out.
    """
    text = f"CAST({expr} AS STRING)"
    trimmed = f"CASE WHEN {sql_is_trimmed(text)} THEN {text} ELSE {sql_trim(text)} END"
    return f"CASE WHEN {text} RLIKE '{_NUMBER_SQL}' THEN try_cast({trimmed} AS DOUBLE) END"


def sql_to_code(expr: str) -> str:
    """Code text: outer whitespace trimmed and ``.0`` dropped from whole numbers."""
    text = f"CAST({expr} AS STRING)"
    whole = f"regexp_replace({sql_trim(text)}, '^([+-]?[0-9]+)[.]0$', '$1')"
    return f"CASE WHEN {sql_is_trimmed(text)} AND NOT endswith({text}, '.0') THEN {text} ELSE {whole} END"


def sql_parse_packed_date(expr: str) -> str:
    """Date from packed ``ddMMyyyy`` text whose leading zero may be lost.

    One trailing ``.0`` is dropped, text shorter than 8 characters is left-padded
    with ``0``, and anything that is not a real calendar date becomes NULL
    (``-9``, 31 February, nine digits).
    """
    digits = f"regexp_extract(CAST({expr} AS STRING), '{_PACKED_DATE_SQL}', 1)"
    return f"try_to_date(lpad({digits}, 8, '0'), 'ddMMyyyy')"


def sql_null_outside(expr: str, lo: float, hi: float) -> str:
    """Keep values in the half-open interval ``(lo, hi]``; others become NULL."""
    return f"CASE WHEN {expr} > {lo!r} AND {expr} <= {hi!r} THEN {expr} END"


def null_missing_token(name: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return F.expr(sql_null_token(quote(name), tokens))


def to_number(name: str) -> Column:
    return F.expr(sql_to_number(quote(name)))


def to_code(name: str) -> Column:
    return F.expr(sql_to_code(quote(name)))


def parse_packed_date(name: str) -> Column:
    return F.expr(sql_parse_packed_date(quote(name)))


def null_outside(name: str, lo: float, hi: float) -> Column:
    return F.expr(sql_null_outside(quote(name), lo, hi))


def flag_in(c: Column | str, codes: Iterable[str]) -> Column:
    """1 when the code is in the set, else 0; a missing code gives 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(list(codes)), F.lit(1)).otherwise(F.lit(0))


def half_even(c: Column | str, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals."""
    return F.bround(F.col(c) if isinstance(c, str) else c, places)


def band(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed interval ``(edges[i], edges[i+1]]`` holding the value.

    Values at or below the first edge, above the last edge, or NULL get NULL.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("band needs one label per interval")
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > lo) & (col <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order(c: Column | str, edges: Sequence[float]) -> Column:
    """1-based position of the right-closed interval holding the value, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (col > lo) & (col <= hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
