"""Shared inputs of the plans: the labelled extracts, the mapping spec and the core table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.functions.columns import band, band_order, flag_in
from surveyframe.operators.harmonise import MappingSpec, harmonise_extracts, mapping_spec
from surveyframe.sources.extracts import SurveyTables, read_extract, read_table


# The JVM leaves larger methods uncompiled, which then run many times slower (in bytes).
COMPILED_METHOD = 8000


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark split the code of wide projections instead of making one method that the JVM does not compile."""
    limit = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(limit)) > COMPILED_METHOD:
        spark.conf.set(limit, COMPILED_METHOD)


@dataclass
class SurveyInputs:
    """Lazily read raw extracts (upper-cased, tokens nulled, labelled) and the mapping.

    The labelled extracts and the mapping spec are built once per instance and
    reused by every query built from it.
    """

    spark: SparkSession
    tables: SurveyTables
    _extracts: list[tuple[str, DataFrame]] | None = field(default=None, repr=False)
    _spec: MappingSpec | None = field(default=None, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> SurveyInputs:
        compile_wide_rows(spark)
        return cls(spark, SurveyTables.in_folder(folder))

    def extracts(self) -> list[tuple[str, DataFrame]]:
        if self._extracts is None:
            self._extracts = [(period, read_extract(self.spark, path, period)) for period, path in self.tables.extracts()]
        return self._extracts

    def raw(self, which: str) -> DataFrame:
        """One raw extract as delivered (original header case), ``'a'`` or ``'b'``."""
        return read_table(self.spark, self.tables.extract_a if which == "a" else self.tables.extract_b)

    def spec(self) -> MappingSpec:
        if self._spec is None:
            self._spec = mapping_spec(read_table(self.spark, self.tables.variable_map))
        return self._spec

    def core(self) -> DataFrame:
        """The harmonised core table, one row per raw record (lazy)."""
        return harmonise_extracts([df for _, df in self.extracts()], self.spec())

    def region_lookup(self) -> DataFrame:
        return read_table(self.spark, self.tables.region_lookup)

    def code_labels(self) -> DataFrame:
        return read_table(self.spark, self.tables.code_labels)


def core_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core table of the survey tables in ``data_dir``."""
    return SurveyInputs.from_folder(spark, data_dir).core()


def employed(status: str = "LABOUR_STATUS"):
    """1 for the employed status codes, else 0 (a missing status gives 0)."""
    return flag_in(F.col(status), presets.EMPLOYED_CODES)


def age_band(age: str = "AGE"):
    return band(F.col(age), presets.AGE_EDGES, presets.AGE_LABELS)


def age_band_order(age: str = "AGE"):
    return band_order(F.col(age), presets.AGE_EDGES)


# Reference SQL (DuckDB dialect) of the core table over the raw tables, written
# out column by column for the two delivered layouts. Queries prefix their own
# reference SQL with it, so every check starts from an independent harmonisation.

_TOKENS_SQL = "('NA', 'N/A', 'NULL', 'NaN', '')"


def raw_text_sql(column: str) -> str:
    v = f"CAST({column} AS VARCHAR)"
    return f"(CASE WHEN {v} IN {_TOKENS_SQL} THEN NULL ELSE {v} END)"


def _first_sql(columns: list[str]) -> str:
    parts = [raw_text_sql(c) for c in columns]
    return parts[0] if len(parts) == 1 else "coalesce(" + ", ".join(parts) + ")"


def number_sql(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def code_sql(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"regexp_replace({t}, '^([+-]?[0-9]+)[.]0$', '\\1')"


def packed_date_sql(x: str) -> str:
    t = f"regexp_replace({x}, '[.]0$', '')"
    p = f"(CASE WHEN length({t}) < 8 THEN lpad({t}, 8, '0') ELSE {t} END)"
    return f"(CASE WHEN regexp_full_match({p}, '[0-9]{{8}}') THEN CAST(try_strptime({p}, '%d%m%Y') AS DATE) END)"


_CORE_SOURCES = {
    "PERSON_ID": ("code", ["IDREF"]),
    "YEAR": ("year", ["FILEYEAR"]),
    "WEIGHT": ("number", ["NPWT22C"]),
    "REF_DATE": ("date", ["REFDTE"]),
    "AGE": ("number", ["AGE"]),
    "SEX": ("code", ["SEX"]),
    "LABOUR_STATUS": ("code", ["ILODEFR"]),
    "OUTCOME_STATUS": ("code", ["IOUTCOME"]),
    "FULLTIME_PARTTIME": ("code", ["FTPT"]),
    "GROSS_WEEKLY_PAY": ("number", ["GRSSWK"]),
    "HOURLY_RATE": ("number", ["HRRATE"]),
    "HOURPAY": ("number", ["HOURPAY"]),
    "HOURS_RAW": ("number", ["TOTHRS", "USUHR", "ACTHR", "SUMHRS", "TTUSHR"]),
    "HIGHEST_QUAL": ("code", ["HIQUAL15", "HIQUAL22"]),
    "HEALTH_LIMITATION": ("code", ["HEALYR"]),
    "ETHNICITY": ("code", ["ETH11EW"]),
    "COUNTRY_NAME": ("code", ["COUNTRY"]),
    "COUNTRY_CODE": ("code", ["CTRY9D"]),
    "REGION_CODE": ("code", ["GOR9D", "GOR9DCENSUS2021"]),
    "COMBINED_AUTHORITY": ("code", ["COMBINEDAUTHORITIES", "COMBINEDAUTHORITIESCENSUS2021"]),
    "ITL2_CODE": ("code", ["ITL221", "ITL221CENSUS2021", "ITL225CENSUS2021"]),
    "ITL3_CODE": ("code", ["ITL321", "ITL321CENSUS2021", "ITL325CENSUS2021"]),
}
_ONLY_B = {"HIQUAL22", "GOR9DCENSUS2021", "COMBINEDAUTHORITIESCENSUS2021", "ITL221CENSUS2021",
           "ITL225CENSUS2021", "ITL321CENSUS2021", "ITL325CENSUS2021"}
_ONLY_A = {"GOR9D", "COMBINEDAUTHORITIES", "ITL221", "ITL321"}


def _extract_sql(table: str, period: str, absent: set[str]) -> str:
    cols = []
    for name, (kind, sources) in _CORE_SOURCES.items():
        present = [s for s in sources if s not in absent]
        raw = _first_sql(present) if present else "CAST(NULL AS VARCHAR)"
        if kind == "code":
            expr = code_sql(raw)
        elif kind == "date":
            expr = packed_date_sql(raw)
        elif kind == "year":
            expr = f"TRY_CAST({number_sql(raw)} AS INTEGER)"
        else:
            expr = number_sql(raw)
        cols.append(f"{expr} AS {name}")
    return f"SELECT {', '.join(cols)}, '{period}' AS SOURCE_PERIOD FROM {table}"


_HOURS_SQL = "(CASE WHEN HOURS_RAW > 0 AND HOURS_RAW <= 100 THEN HOURS_RAW END)"

CORE_CTE_SQL = (
    "core_raw AS ("
    + _extract_sql("survey_extract_a", "2019-2021", _ONLY_B)
    + " UNION ALL "
    + _extract_sql("survey_extract_b", "2022-2024", _ONLY_A)
    + "), core AS (SELECT PERSON_ID, SOURCE_PERIOD, YEAR, WEIGHT, REF_DATE, AGE, SEX, LABOUR_STATUS, "
    "OUTCOME_STATUS, FULLTIME_PARTTIME, GROSS_WEEKLY_PAY, HOURLY_RATE, HOURPAY, "
    f"{_HOURS_SQL} AS HOURS_WORKED_WEEK, HOURLY_RATE * {_HOURS_SQL} AS ESTIMATED_WEEKLY_PAY, "
    "HIGHEST_QUAL, HEALTH_LIMITATION, ETHNICITY, COUNTRY_NAME, COUNTRY_CODE, REGION_CODE, "
    "COMBINED_AUTHORITY, ITL2_CODE, ITL3_CODE FROM core_raw)"
)

# Employment flag of the core table in the reference SQL.
EMPLOYED_SQL = "(CASE WHEN LABOUR_STATUS IN ('1', '4') THEN 1 ELSE 0 END)"

# Right-closed age band label and position in the reference SQL.
AGE_BAND_SQL = (
    "(CASE WHEN AGE > 0 AND AGE <= 15 THEN '0–15' WHEN AGE > 15 AND AGE <= 24 THEN '16–24' "
    "WHEN AGE > 24 AND AGE <= 34 THEN '25–34' WHEN AGE > 34 AND AGE <= 44 THEN '35–44' "
    "WHEN AGE > 44 AND AGE <= 54 THEN '45–54' WHEN AGE > 54 AND AGE <= 64 THEN '55–64' "
    "WHEN AGE > 64 AND AGE <= 100 THEN '65+' END)"
)
AGE_BAND_ORDER_SQL = (
    "(CASE WHEN AGE > 0 AND AGE <= 15 THEN 1 WHEN AGE > 15 AND AGE <= 24 THEN 2 "
    "WHEN AGE > 24 AND AGE <= 34 THEN 3 WHEN AGE > 34 AND AGE <= 44 THEN 4 "
    "WHEN AGE > 44 AND AGE <= 54 THEN 5 WHEN AGE > 54 AND AGE <= 64 THEN 6 "
    "WHEN AGE > 64 AND AGE <= 100 THEN 7 END)"
)

# The core table itself.
CORE_TABLE_SQL = f"WITH {CORE_CTE_SQL} SELECT * FROM core"
