"""Data-quality profiles: missingness, coverage, value counts, duplicates, dates.

Wide profiles are computed as one aggregate over all columns and then unpivoted,
never as one job per column, so a 500-column extract costs one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.functions.columns import MISSING_TOKENS, half_even, quote, to_code


def _unpivot_counts(agg: DataFrame, names: Sequence[str], prefix: str, value: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``prefix + name`` into (variable, value) rows."""
    rows = F.array(*[F.struct(F.lit(n).alias("variable"), F.col(prefix + n).alias(value)) for n in names])
    return agg.select("n_rows", F.inline(rows))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None, tokens: Sequence[str] | None = None) -> DataFrame:
    """Rows (``n_rows``) and NULL count (``nulls``) of every column, from one scan.

    With ``tokens``, text equal to one of them also counts as missing.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    types = dict(df.dtypes)
    for c in columns:
        cond = F.col(c).isNull()
        if tokens is not None and types[c] == "string":
            cond = cond | F.col(c).isin(list(tokens))
        aggs.append(F.count_if(cond).alias("m__" + c))
    return _unpivot_counts(df.agg(*aggs), columns, "m__", "nulls")


def missingness(df: DataFrame, columns: Sequence[str] | None = None, tokens: Sequence[str] | None = None) -> DataFrame:
    """Missing percent of each column, rounded half-even to 2 places, with a rank.

    ``rank`` orders by the unrounded percent descending, then name ascending.
    ``pct_raw`` keeps the unrounded value for rules that need it.
    """
    counts = null_counts(df, columns, tokens)
    pct = F.when(F.col("n_rows") > 0, F.col("nulls") * 100.0 / F.col("n_rows"))
    w = Window.orderBy(F.desc("pct_raw"), F.asc("variable"))
    return (
        counts.withColumn("pct_raw", pct)
        .withColumn("missing_pct", half_even("pct_raw"))
        .withColumn("rank", F.row_number().over(w))  # one row per column: tiny
    )


def raw_missingness(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Missing percent of every raw column, counting the missing tokens as missing."""
    m = missingness(df, tokens=tokens)
    return m.select(
        "variable",
        "missing_pct",
        (F.col("nulls") == F.col("n_rows")).alias("all_missing"),
        "pct_raw",
    )


def coverage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-missing count, missing percent and 100 minus the rounded missing percent."""
    counts = null_counts(df, columns)
    missing = half_even(F.when(F.col("n_rows") > 0, F.col("nulls") * 100.0 / F.col("n_rows")))
    return counts.select(
        "variable",
        (F.col("n_rows") - F.col("nulls")).alias("non_missing"),
        missing.alias("missing_pct"),
        (F.lit(100.0) - missing).alias("coverage_pct"),
    )


def select_variables(
    missing: DataFrame, provenance: str, protected: Sequence[str], max_missing: float
) -> DataFrame:
    """Keep or exclude each column; the first matching rule wins and gives the reason."""
    reason = (
        F.when(F.col("variable") == provenance, F.lit("provenance"))
        .when(F.col("variable").isin(list(protected)), F.lit("protected"))
        .when(F.col("pct_raw") <= max_missing, F.lit(f"missing <= {max_missing:g}%"))
        .otherwise(F.lit(f"missing > {max_missing:g}%"))
    )
    keep = (F.col("variable") == provenance) | F.col("variable").isin(list(protected)) | (F.col("pct_raw") <= max_missing)
    return missing.select(
        "variable",
        "missing_pct",
        F.when(keep, F.lit("keep")).otherwise(F.lit("exclude")).alias("decision"),
        reason.alias("reason"),
    )


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(variable, value) pairs of the listed columns, as text; one output row per input cell."""
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(cells))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-NULL value per column, with its share and rank.

    Map-side partial aggregation collapses hot values before the shuffle, so a
    value holding a third of all rows costs one combined row per task.
    """
    counts = long_values(df, columns).where(F.col("value").isNotNull()).groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_var = Window.partitionBy("variable")
    ranked = Window.partitionBy("variable").orderBy(F.desc("rows"), F.asc("value"))
    return counts.select(
        "variable",
        "value",
        "rows",
        (F.col("rows") * 100.0 / F.sum("rows").over(per_var)).alias("pct"),
        F.row_number().over(ranked).alias("rank"),
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of each column (sorted by code point), their count, and NULL presence.

    Values are first made distinct in a distributed aggregate, so only the
    distinct codes of a column are gathered into its list.
    """
    cells = long_values(df, columns)
    distinct = cells.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("rows"))
    out = distinct.groupBy("variable").agg(
        F.count("value").alias("distinct_count"),
        F.max(F.col("value").isNull()).alias("has_null"),
        F.sort_array(F.collect_list("value")).alias("values"),
    )
    names = F.array(*[F.lit(c) for c in columns])
    all_vars = df.sparkSession.range(1).select(F.explode(names).alias("variable"))
    return all_vars.join(out, "variable", "left").select(
        "variable",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.coalesce("has_null", F.lit(False)).alias("has_null"),
        F.coalesce("values", F.array().cast("array<string>")).alias("values"),
    )


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that are the same for equal rows and, together, for no others.

    The second takes the columns in reverse. Both take the positions of NULLs, which a
    hash of the values alone leaves out. That any two of a billion different rows agree
    in both hashes is less likely than one in 10^20.
    """
    values = [F.col(quote(c)) for c in columns]
    nulls = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in values])
    return [F.xxhash64(nulls, *values), F.xxhash64(nulls, *reversed(values))]


def duplicate_rows(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Rows equal in every column to an earlier row (NULL equals NULL), per group.

    Only the 16 bytes of each row's digest are shuffled, never whole rows, however many
    of them repeat. Groups without repeated rows give no row.
    """
    g = list(group)
    first, second = row_digest(df.columns)
    digests = df.select(*g, first.alias("_first"), second.alias("_second"))
    counts = digests.groupBy(*g, "_first", "_second").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counts.groupBy(*g).agg(F.sum(F.col("_n") - 1).alias("duplicate_rows"))


def date_profile(values: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """Non-NULL count, parsed count, parse percent and date range of each candidate.

    ``parsed`` maps a column name to the expression that parses it.
    """
    aggs = []
    for name, expr in parsed.items():
        aggs += [
            F.count(F.col(name)).alias(f"n__{name}"),
            F.count(expr).alias(f"p__{name}"),
            F.min(expr).alias(f"lo__{name}"),
            F.max(expr).alias(f"hi__{name}"),
        ]
    agg = values.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("variable"),
                F.col(f"n__{n}").alias("non_null"),
                F.col(f"p__{n}").alias("parsed"),
                F.col(f"lo__{n}").alias("min_date"),
                F.col(f"hi__{n}").alias("max_date"),
            )
            for n in parsed
        ]
    )
    return agg.select(F.inline(rows)).select(
        "variable",
        "non_null",
        "parsed",
        half_even(F.when(F.col("non_null") > 0, F.col("parsed") * 100.0 / F.col("non_null"))).alias("parse_pct"),
        "min_date",
        "max_date",
    )


def schema_drift(missing_a: DataFrame, missing_b: DataFrame, names_a: Sequence[str], names_b: Sequence[str]) -> DataFrame:
    """Each upper-cased column's side, its missing percent on each side, and exact-case agreement."""
    exact = {n.upper() for n in set(names_a) & set(names_b)}
    a = missing_a.select("variable", F.col("missing_pct").alias("missing_a"), F.lit(True).alias("_a"))
    b = missing_b.select("variable", F.col("missing_pct").alias("missing_b"), F.lit(True).alias("_b"))
    side = (
        F.when(F.col("_a") & F.col("_b"), F.lit("both"))
        .when(F.col("_a"), F.lit("a_only"))
        .otherwise(F.lit("b_only"))
    )
    return a.join(b, "variable", "full").select(
        "variable",
        side.alias("side"),
        "missing_a",
        "missing_b",
        F.col("variable").isin(sorted(exact)).alias("exact_case_match"),
    )


def missingness_by_cell(df: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Missing values of every other column, told apart by whether its question was asked in the row's cell.

    A column was asked in a cell of ``cell`` values (null is one) if any row there
    has a value. One row per column: ``structural`` rows lie in cells where it was
    not asked, ``asked`` in the others, and ``item_missing`` of those lack a value.
    One pass counts rows and values per cell; everything else works on the cells.
    """
    columns = [c for c in df.columns if c not in cell]
    cells = df.groupBy(*cell).agg(F.count("*").alias("_rows"), *(F.count(quote(c)).alias(f"n__{c}") for c in columns))
    counts = F.explode(F.array(*(F.struct(F.lit(c).alias("variable"), F.col(quote(f"n__{c}")).alias("n")) for c in columns)))
    each = cells.select("_rows", counts.alias("_c")).select("_rows", "_c.*")
    asked = F.col("n") > 0
    total = each.groupBy("variable").agg(
        F.sum(F.when(asked, 0).otherwise(F.col("_rows"))).alias("structural"),
        F.sum(F.when(asked, F.col("_rows")).otherwise(0)).alias("asked"),
        F.sum(F.when(asked, F.col("_rows") - F.col("n")).otherwise(0)).alias("item_missing"),
    )
    share = F.when(F.col("asked") > 0, 100.0 * F.col("item_missing") / F.col("asked"))
    return total.withColumn("item_missing_pct", share)


def check_codes(extract: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How the codes in ``columns`` compare with ``dictionary`` (``variable``, ``code``), one row per column.

    ``missing`` counts nulls, ``known`` values of the dictionary and ``unknown`` all
    others; ``unknown_codes`` and ``unused_codes`` list the codes that only one side
    has, in ascending order. One pass over the extract counts every code of every
    column; only distinct codes meet the dictionary.
    """
    held = F.explode(F.array(*(F.struct(F.lit(c).alias("variable"), to_code(c).alias("code")) for c in columns)))
    counts = extract.select(held.alias("_v")).select("_v.*").groupBy("variable", "code").agg(F.count("*").alias("n"))
    listed = dictionary.where(F.col("variable").isin(*columns)).select("variable", "code", F.lit(True).alias("listed")).distinct()
    both = counts.join(listed, ["variable", "code"], "full")
    n, known = F.coalesce("n", F.lit(0)), F.coalesce("listed", F.lit(False))
    stray = ~known & F.col("code").isNotNull()
    return both.groupBy("variable").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("code").isNull(), n).otherwise(0)).alias("missing"),
        F.sum(F.when(known, n).otherwise(0)).alias("known"),
        F.sum(F.when(stray, n).otherwise(0)).alias("unknown"),
        F.array_sort(F.collect_list(F.when(stray, F.col("code")))).alias("unknown_codes"),
        F.array_sort(F.collect_list(F.when(F.col("n").isNull(), F.col("code")))).alias("unused_codes"),
    )
