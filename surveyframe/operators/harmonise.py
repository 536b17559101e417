"""Harmonising drifted extracts into the typed core table.

A declarative mapping (the ``variable_map`` table) names, for each canonical
column, its candidate raw columns in priority order and the kind of value. For
each extract the candidates absent from its header are dropped up front, the
rest are coalesced left to right, and only then converted, so junk in an earlier
source hides a good later one. The whole mapping is one ``select`` per extract:
no shuffle, one scan, fully code-generated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.functions.columns import (
    quote,
    sql_null_outside,
    sql_parse_packed_date,
    sql_to_code,
    sql_to_number,
)

_SQL_TYPES = {"number": "double", "code": "string", "date": "date"}


@dataclass(frozen=True)
class CanonicalColumn:
    """One canonical column: its candidates in priority order and its value kind."""

    name: str
    kind: str
    protected: bool
    candidates: tuple[str, ...]


@dataclass(frozen=True)
class MappingSpec:
    """The harmonisation spec: canonical columns plus their output types and rules."""

    columns: tuple[CanonicalColumn, ...]
    integer_columns: tuple[str, ...] = ("YEAR",)
    ranges: Mapping[str, tuple[float, float]] = field(
        default_factory=lambda: {"HOURS_WORKED_WEEK": presets.HOURS_RANGE}
    )
    products: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {"ESTIMATED_WEEKLY_PAY": ("HOURLY_RATE", "HOURS_WORKED_WEEK")}
    )
    output_order: tuple[str, ...] = presets.CORE_COLUMNS

    def column(self, name: str) -> CanonicalColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def protected(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.protected)

    def output_type(self, name: str) -> str:
        if name in self.integer_columns:
            return "int"
        if name in self.products:
            return "double"
        if name == "SOURCE_PERIOD":
            return "string"
        return _SQL_TYPES[self.column(name).kind]


def mapping_spec(variable_map: DataFrame, **options) -> MappingSpec:
    """Build the spec from a ``variable_map`` table (canonical, priority, raw_name, value_kind, protected)."""
    rows = (
        variable_map.select(
            F.col("canonical"),
            F.col("priority").cast("int").alias("priority"),
            F.upper(F.col("raw_name")).alias("raw_name"),
            F.col("value_kind"),
            F.col("protected").cast("boolean").alias("protected"),
        )
        .distinct()  # repeated rows are copies
        .collect()
    )
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r["canonical"], []).append(r)
    columns = []
    for name, entries in by_name.items():
        entries.sort(key=lambda r: r["priority"])
        kinds = {r["value_kind"] for r in entries}
        if len(kinds) != 1 or next(iter(kinds)) not in _SQL_TYPES:
            raise ValueError(f"{name}: one value kind of {sorted(_SQL_TYPES)} expected, got {sorted(kinds)}")
        columns.append(
            CanonicalColumn(
                name=name,
                kind=entries[0]["value_kind"],
                protected=any(bool(r["protected"]) for r in entries),
                candidates=tuple(r["raw_name"] for r in entries),
            )
        )
    columns.sort(key=lambda c: (presets.CORE_COLUMNS.index(c.name) if c.name in presets.CORE_COLUMNS else 999, c.name))
    order = list(presets.CORE_COLUMNS)
    order += [c.name for c in columns if c.name not in order]
    return MappingSpec(columns=tuple(columns), output_order=tuple(order), **options)


def present_candidates(df: DataFrame, column: CanonicalColumn) -> list[str]:
    """Candidates found in the (upper-cased) header, in priority order."""
    header = set(df.columns)
    return [c for c in column.candidates if c in header]


def first_present(df: DataFrame, candidates: Sequence[str]) -> str:
    """SQL for the first non-NULL value among the candidates present; NULL text when none is."""
    header = set(df.columns)
    present = [f"CAST({quote(c)} AS STRING)" for c in candidates if c in header]
    if not present:
        return "CAST(NULL AS STRING)"
    return present[0] if len(present) == 1 else "coalesce(" + ", ".join(present) + ")"


def convert(raw: str, kind: str) -> str:
    """SQL converting coalesced raw text to the canonical kind."""
    if kind == "number":
        return sql_to_number(raw)
    if kind == "code":
        return sql_to_code(raw)
    if kind == "date":
        return sql_parse_packed_date(raw)
    raise ValueError(f"unknown value kind {kind!r}")


def raw_values(df: DataFrame, spec: MappingSpec) -> dict[str, str]:
    """SQL for the coalesced raw text of each canonical column, before conversion."""
    return {c.name: first_present(df, present_candidates(df, c)) for c in spec.columns}


def harmonise(extract: DataFrame, spec: MappingSpec) -> DataFrame:
    """Typed core columns of one labelled extract (upper-cased, tokens nulled).

    Two projections: the first coalesces and converts each canonical column,
    the second applies range rules and derived products; Catalyst collapses
    them into one.
    """
    raw = raw_values(extract, spec)
    typed = []
    for c in spec.columns:
        value = convert(raw[c.name], c.kind)
        if c.name in spec.integer_columns:
            value = f"try_cast({value} AS INT)"
        typed.append(f"{value} AS {quote(c.name)}")
    typed.append(quote("SOURCE_PERIOD"))
    step = extract.selectExpr(*typed)
    out = []
    for name in spec.output_order:
        if name in spec.products:
            left, right = spec.products[name]
            expr = f"{_ranged(spec, left)} * {_ranged(spec, right)}"
        elif name in spec.ranges or name in step.columns:
            expr = _ranged(spec, name)
        else:
            expr = "NULL"
        out.append(f"CAST({expr} AS {spec.output_type(name).upper()}) AS {quote(name)}")
    return step.selectExpr(*out)


def _ranged(spec: MappingSpec, name: str) -> str:
    if name in spec.ranges:
        lo, hi = spec.ranges[name]
        return "(" + sql_null_outside(quote(name), lo, hi) + ")"
    return quote(name)


def harmonise_extracts(extracts: Sequence[DataFrame], spec: MappingSpec) -> DataFrame:
    """Core table of several labelled extracts: each harmonised, then UNION ALL."""
    parts = [harmonise(df, spec) for df in extracts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mapping_lineage(extracts: Sequence[tuple[str, DataFrame]], spec: MappingSpec) -> DataFrame:
    """Per period and canonical column: candidates, those present, and the rows each supplied.

    ``supplied_rows`` counts rows where some present candidate is non-NULL and
    ``used_first`` rows where the first present candidate is. One aggregate per
    extract computes every count in a single scan.
    """
    parts = []
    for period, df in extracts:
        aggs = []
        meta = []
        for c in spec.columns:
            present = present_candidates(df, c)
            if present:
                aggs.append(F.count(F.expr(first_present(df, present))).alias(f"s__{c.name}"))
                aggs.append(F.count(F.col(present[0])).alias(f"f__{c.name}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"s__{c.name}"))
                aggs.append(F.lit(0).cast("bigint").alias(f"f__{c.name}"))
            meta.append((c.name, ",".join(c.candidates), ",".join(present) or "<missing in source>"))
        counts = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("canonical"),
                    F.lit(options).alias("raw_options"),
                    F.lit(used).alias("raw_used"),
                    F.col(f"s__{name}").alias("supplied_rows"),
                    F.col(f"f__{name}").alias("used_first"),
                )
                for name, options, used in meta
            ]
        )
        parts.append(counts.select(F.lit(period).alias("period"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("period", "canonical", "raw_options", "raw_used", "supplied_rows", "used_first")
