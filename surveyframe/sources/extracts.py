"""Reading, labelling and stacking the raw survey extracts.

Each extract is read on its own, because the two header layouts differ: a
positional multi-file read would silently line up the wrong columns. Names are
upper-cased so that headers that differ only in case meet, and every raw text
column keeps its raw value except the exact missing-value tokens, which become
NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from surveyframe import presets
from surveyframe.functions.columns import MISSING_TOKENS, quote, sql_null_token


@dataclass(frozen=True)
class SurveyTables:
    """Locations of the raw extracts and the three reference tables."""

    extract_a: str
    extract_b: str
    variable_map: str
    region_lookup: str
    code_labels: str
    period_a: str = presets.PERIOD_A
    period_b: str = presets.PERIOD_B

    @classmethod
    def in_folder(cls, folder: str, suffix: str = ".parquet") -> SurveyTables:
        """Tables named ``survey_extract_a``, ``survey_extract_b``, ... in one folder."""
        folder = folder.rstrip("/")
        return cls(
            extract_a=f"{folder}/survey_extract_a{suffix}",
            extract_b=f"{folder}/survey_extract_b{suffix}",
            variable_map=f"{folder}/variable_map{suffix}",
            region_lookup=f"{folder}/region_lookup{suffix}",
            code_labels=f"{folder}/code_labels{suffix}",
        )

    def extracts(self) -> list[tuple[str, str]]:
        """(period label, path) of each raw extract, in period order."""
        return [(self.period_a, self.extract_a), (self.period_b, self.extract_b)]


def read_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a Parquet table, or CSV files with a header whose values all stay text.

    CSV values may be quoted and then hold commas, line breaks, outer spaces and
    doubled quotes. Because a record may go over several lines, each file is read by
    one task; large deliveries should come in several files, all with one header.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=False).csv(path)
    return spark.read.format(fmt).load(path)


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name; two names that collide are an error."""
    upper = [c.upper() for c in df.columns]
    seen: dict[str, str] = {}
    for raw, up in zip(df.columns, upper):
        if up in seen:
            raise ValueError(f"columns {seen[up]!r} and {raw!r} collide after upper-casing")
        seen[up] = raw
    return df.toDF(*upper)


def null_tokens(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace exact missing-value tokens with NULL in every text column."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.selectExpr(
        *[f"{sql_null_token(quote(c), tokens)} AS {quote(c)}" if c in text else quote(c) for c in df.columns]
    )


def label_extract(df: DataFrame, period: str) -> DataFrame:
    """Upper-cased, token-nulled extract with a constant ``SOURCE_PERIOD`` column."""
    out = null_tokens(upper_case_columns(df))
    return out.withColumn("SOURCE_PERIOD", F.lit(period))


def read_extract(spark: SparkSession, path: str, period: str) -> DataFrame:
    """Read one raw extract and label it with its period."""
    return label_extract(read_table(spark, path), period)


def stack_extracts(frames: Sequence[DataFrame], layout: Sequence[str] = ()) -> DataFrame:
    """UNION ALL by column name; a column absent from an extract is NULL in its rows.

    Columns named in ``layout`` come first in that order, the rest follow in
    order of first appearance, and ``SOURCE_PERIOD`` comes last.
    """
    if not frames:
        raise ValueError("nothing to stack")
    types: dict[str, object] = {}
    for df in frames:
        for f in df.schema.fields:
            prev = types.setdefault(f.name, f.dataType)
            if prev != f.dataType:
                # Align mismatched types on text rather than let the union cast
                # text to a number and fail on junk.
                types[f.name] = StringType()
    seen = list(types)
    order = [c for c in layout if c in types]
    order += [c for c in seen if c not in order and c != "SOURCE_PERIOD"]
    if "SOURCE_PERIOD" in types:
        order.append("SOURCE_PERIOD")
    aligned = []
    for df in frames:
        present = set(df.columns)
        aligned.append(
            df.select(
                [
                    (F.col(c).cast(types[c]) if c in present else F.lit(None).cast(types[c])).alias(c)
                    for c in order
                ]
            )
        )
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def read_stacked(spark: SparkSession, tables: SurveyTables, layout: Sequence[str] = presets.RAW_LAYOUT) -> DataFrame:
    """Both raw extracts stacked by upper-cased name with their provenance."""
    return stack_extracts([read_extract(spark, p, period) for period, p in tables.extracts()], layout)
