"""Profiling and harmonisation audits of the raw extracts and the core table.

Each function takes a Spark session and the folder holding the survey tables
and returns a result DataFrame; the jobs at the end also write their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.functions.columns import MISSING_TOKENS, parse_packed_date, sql_to_number, to_number
from surveyframe.operators import profile
from surveyframe.operators.harmonise import first_present, mapping_lineage as lineage_of, present_candidates
from surveyframe.operators.ordering import first_rows
from surveyframe.plans.core import CORE_CTE_SQL, SurveyInputs, number_sql, packed_date_sql, raw_text_sql
from surveyframe.sources.extracts import stack_extracts, upper_case_columns
from surveyframe.sources.sinks import job_folder, write_preview, write_table

_EXTRACT_LETTER = {presets.PERIOD_A: "a", presets.PERIOD_B: "b"}


def stack_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw extracts stacked by upper-cased column name, raw text kept, tokens NULL."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    return stack_extracts([df for _, df in inputs.extracts()], presets.RAW_LAYOUT)


def reference_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse outcome counts of the packed reference date per file year.

    Outcomes: ``parsed`` (a real date), ``invalid`` (present but not a date) and
    ``missing``. ``late_rows`` counts parsed dates in a year before the file year.
    """
    inputs = SurveyInputs.from_folder(spark, data_dir)
    parts = [
        df.select(
            to_number("FILEYEAR").try_cast("int").alias("file_year"),
            F.col("REFDTE").alias("raw"),
            parse_packed_date("REFDTE").alias("date"),
        )
        for _, df in inputs.extracts()
    ]
    dates = parts[0].unionByName(parts[1])
    outcome = (
        F.when(F.col("raw").isNull(), F.lit("missing"))
        .when(F.col("date").isNull(), F.lit("invalid"))
        .otherwise(F.lit("parsed"))
    )
    return (
        dates.withColumn("outcome", outcome)
        .groupBy("file_year", "outcome")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
            F.count_if(F.year("date") < F.col("file_year")).alias("late_rows"),
        )
    )


def numeric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric canonical column and period: present raw values, conversion failures, negatives."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    spec = inputs.spec()
    numeric = [c for c in spec.columns if c.kind == "number"]
    parts = []
    for period, df in inputs.extracts():
        aggs = []
        for c in numeric:
            raw_sql = first_present(df, present_candidates(df, c))
            raw, num = F.expr(raw_sql), F.expr(sql_to_number(raw_sql))
            aggs += [
                F.count(raw).alias(f"p__{c.name}"),
                F.count_if(raw.isNotNull() & num.isNull()).alias(f"f__{c.name}"),
                F.count_if(num < 0).alias(f"n__{c.name}"),
            ]
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.name).alias("canonical"),
                    F.col(f"p__{c.name}").alias("present"),
                    F.col(f"f__{c.name}").alias("failed"),
                    F.col(f"n__{c.name}").alias("negative"),
                )
                for c in numeric
            ]
        )
        parts.append(df.agg(*aggs).select(F.lit(period).alias("period"), F.inline(rows)))
    out = parts[0].unionByName(parts[1])
    return out.select("canonical", "period", "present", "failed", "negative")


def _raw_missing(inputs: SurveyInputs, which: str) -> DataFrame:
    return profile.raw_missingness(upper_case_columns(inputs.raw(which)), MISSING_TOKENS)


def raw_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing percent of every raw column in each extract, counting missing tokens."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    parts = [
        _raw_missing(inputs, w).select(F.lit(w).alias("extract"), "variable", "missing_pct", "all_missing")
        for w in ("a", "b")
    ]
    return parts[0].unionByName(parts[1])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's side (both, a_only, b_only) with its missing percent on each side."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    a, b = inputs.raw("a"), inputs.raw("b")
    return profile.schema_drift(_raw_missing(inputs, "a"), _raw_missing(inputs, "b"), a.columns, b.columns)


def date_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rate and range of the candidate date columns of each extract."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    parts = []
    for period, df in inputs.extracts():
        year = F.col("FILEYEAR")
        parsed = {
            "REFDTE": parse_packed_date("REFDTE"),
            "FILEYEAR": F.when(year.rlike(r"^[0-9]{4}$"), F.try_to_date(year, "yyyy")),
        }
        parts.append(
            profile.date_profile(df, parsed).select(F.lit(_EXTRACT_LETTER.get(period, period)).alias("extract"), "*")
        )
    return parts[0].unionByName(parts[1])


def _profile_table(inputs: SurveyInputs) -> DataFrame:
    extracts = inputs.extracts()
    stacked = stack_extracts([df for _, df in extracts], presets.RAW_LAYOUT)
    year = to_number("FILEYEAR")
    sizes = stacked.groupBy("SOURCE_PERIOD").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(year).try_cast("int").alias("min_year"),
        F.max(year).try_cast("int").alias("max_year"),
    )
    dups = profile.duplicate_rows(stacked, ["SOURCE_PERIOD"])
    ncols = {period: len(df.columns) - 1 for period, df in extracts}  # without SOURCE_PERIOD
    letters = F.create_map(*[x for p in ncols for x in (F.lit(p), F.lit(_EXTRACT_LETTER.get(p, p)))])
    widths = F.create_map(*[x for p, n in ncols.items() for x in (F.lit(p), F.lit(n))])
    per = sizes.join(dups, "SOURCE_PERIOD", "left").select(
        letters[F.col("SOURCE_PERIOD")].alias("source"),
        "rows",
        widths[F.col("SOURCE_PERIOD")].alias("columns"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        "min_year",
        "max_year",
    )
    union = per.agg(
        F.lit("all").alias("source"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.lit(len(stacked.columns)).alias("columns"),
        F.sum("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
    )
    return per.unionByName(union).select(
        "source", "rows", F.col("columns").cast("int").alias("columns"), "duplicate_rows", "min_year", "max_year"
    )


def profile_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Profile and compare the raw extracts; write every table under ``out_dir``."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    tables = {
        "extract_profile": _profile_table(inputs),
        "raw_missingness": raw_missingness(spark, data_dir),
        "schema_drift": schema_drift(spark, data_dir),
        "date_column_profile": date_column_profile(spark, data_dir),
    }
    return {name: write_table(df, f"{out_dir}/{name}") for name, df in tables.items()}


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, repeated rows and year range of each extract and their union (writes the profile tables)."""
    out = job_folder(spark, "profile_extracts", data_dir)
    paths = profile_job(spark, data_dir, out)
    return spark.read.parquet(paths["extract_profile"])


def mapping_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and canonical column: candidates, those present, and rows each source supplied."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    return lineage_of(inputs.extracts(), inputs.spec())


def _core_missingness(core: DataFrame) -> DataFrame:
    return profile.missingness(core)


def column_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of core rows missing each core column, ranked descending."""
    core = SurveyInputs.from_folder(spark, data_dir).core()
    return _core_missingness(core).select("variable", "missing_pct", F.col("rank").cast("int").alias("rank"))


def _selection(core: DataFrame, spec) -> DataFrame:
    return profile.select_variables(_core_missingness(core), "SOURCE_PERIOD", spec.protected, presets.MAX_MISSING_PCT)


def variable_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or exclude each core column by the missingness rule, with the reason."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    return _selection(inputs.core(), inputs.spec())


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing count, missing percent and coverage percent of chosen core columns."""
    core = SurveyInputs.from_folder(spark, data_dir).core()
    return profile.coverage(core, presets.COVERAGE_COLUMNS)


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and rank of each value of the main code columns."""
    core = SurveyInputs.from_folder(spark, data_dir).core()
    return profile.value_counts(core, presets.CODE_COLUMNS).select(
        "variable", "value", "rows", "pct", F.col("rank").cast("int").alias("rank")
    )


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, their count and NULL presence for each core text column but the identifier."""
    core = SurveyInputs.from_folder(spark, data_dir).core()
    text = [n for n, t in core.dtypes if t == "string" and n != "PERSON_ID"]
    return profile.distinct_values(core, text)


PREVIEW_ORDER = ("YEAR", "PERSON_ID", "SOURCE_PERIOD", "REF_DATE")


def preview_rows(core: DataFrame, n: int = 5000) -> DataFrame:
    """The first ``n`` core rows by year, person, period and reference date (NULLs last)."""
    return first_rows(core, PREVIEW_ORDER, n)


def core_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 5,000 core rows in the stated order, also written as one CSV file."""
    core = SurveyInputs.from_folder(spark, data_dir).core()
    head = preview_rows(core)
    path = f"{job_folder(spark, 'core_preview', data_dir)}/core_preview_csv"
    write_preview(head, path, [F.col(c).asc_nulls_last() for c in PREVIEW_ORDER])
    return head


def prepare_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Harmonise both extracts and write the core table and its audits under ``out_dir``.

    The core table is written once, partitioned by YEAR, and every audit reads
    that written copy, so the raw extracts are parsed once.
    """
    inputs = SurveyInputs.from_folder(spark, data_dir)
    spec = inputs.spec()
    core_path = write_table(inputs.core(), f"{out_dir}/core", partition_by=["YEAR"])
    core = spark.read.parquet(core_path).select(*spec.output_order)
    paths = {"core": core_path}
    paths["mapping_lineage"] = write_table(lineage_of(inputs.extracts(), spec), f"{out_dir}/mapping_lineage")
    missing = _core_missingness(core).select("variable", "missing_pct", F.col("rank").cast("int").alias("rank"))
    paths["column_missingness"] = write_table(missing, f"{out_dir}/column_missingness")
    paths["variable_selection"] = write_table(_selection(core, spec), f"{out_dir}/variable_selection")
    paths["core_preview"] = write_preview(
        preview_rows(core), f"{out_dir}/core_preview_csv", [F.col(c).asc_nulls_last() for c in PREVIEW_ORDER]
    )
    return paths


def prepare_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed core table, one row per raw record (runs the preparation job and reads its output)."""
    inputs = SurveyInputs.from_folder(spark, data_dir)
    out = job_folder(spark, "prepare_core", data_dir)
    paths = prepare_job(spark, data_dir, out)
    return spark.read.parquet(paths["core"]).select(*inputs.spec().output_order)


# Reference SQL (DuckDB) of the audits above, over the raw tables.


def _missing_sql(column: str) -> str:
    return f"SELECT '{column}' AS variable, 100.0 * COUNT(*) FILTER (WHERE {column} IS NULL) / COUNT(*) AS pct FROM core"


_CORE_MISSING_SQL = (
    f"{CORE_CTE_SQL}, missing AS (" + " UNION ALL ".join(_missing_sql(c) for c in presets.CORE_COLUMNS) + ")"
)

COLUMN_MISSINGNESS_SQL = (
    f"WITH {_CORE_MISSING_SQL} SELECT variable, round_even(pct, 2) AS missing_pct, "
    "CAST(ROW_NUMBER() OVER (ORDER BY pct DESC, variable) AS INTEGER) AS rank FROM missing"
)

VARIABLE_SELECTION_SQL = (
    f"WITH {_CORE_MISSING_SQL}, protected AS (SELECT DISTINCT canonical FROM variable_map WHERE protected) "
    "SELECT variable, round_even(pct, 2) AS missing_pct, "
    "CASE WHEN variable = 'SOURCE_PERIOD' OR variable IN (SELECT canonical FROM protected) OR pct <= 85 "
    "THEN 'keep' ELSE 'exclude' END AS decision, "
    "CASE WHEN variable = 'SOURCE_PERIOD' THEN 'provenance' "
    "WHEN variable IN (SELECT canonical FROM protected) THEN 'protected' "
    "WHEN pct <= 85 THEN 'missing <= 85%' ELSE 'missing > 85%' END AS reason FROM missing"
)


def _coverage_sql(column: str) -> str:
    m = f"round_even(100.0 * COUNT(*) FILTER (WHERE {column} IS NULL) / COUNT(*), 2)"
    return (
        f"SELECT '{column}' AS variable, COUNT({column}) AS non_missing, {m} AS missing_pct, "
        f"100.0 - {m} AS coverage_pct FROM core"
    )


COLUMN_COVERAGE_SQL = f"WITH {CORE_CTE_SQL} " + " UNION ALL ".join(
    _coverage_sql(c) for c in presets.COVERAGE_COLUMNS
)


def _values_sql(column: str) -> str:
    return (
        f"SELECT '{column}' AS variable, {column} AS value, COUNT(*) AS rows FROM core "
        f"WHERE {column} IS NOT NULL GROUP BY {column}"
    )


CODE_VALUE_COUNTS_SQL = (
    f"WITH {CORE_CTE_SQL}, counts AS (" + " UNION ALL ".join(_values_sql(c) for c in presets.CODE_COLUMNS) + ") "
    "SELECT variable, value, rows, 100.0 * rows / SUM(rows) OVER (PARTITION BY variable) AS pct, "
    "CAST(ROW_NUMBER() OVER (PARTITION BY variable ORDER BY rows DESC, value) AS INTEGER) AS rank FROM counts"
)


def _dates_sql(table: str) -> str:
    raw = raw_text_sql("REFDTE")
    return (
        f"SELECT TRY_CAST({number_sql(raw_text_sql('FILEYEAR'))} AS INTEGER) AS file_year, {raw} AS raw, "
        f"{packed_date_sql(raw)} AS date FROM {table}"
    )


REFERENCE_DATES_SQL = (
    f"WITH dates AS ({_dates_sql('survey_extract_a')} UNION ALL {_dates_sql('survey_extract_b')}), "
    "labelled AS (SELECT *, CASE WHEN raw IS NULL THEN 'missing' WHEN date IS NULL THEN 'invalid' "
    "ELSE 'parsed' END AS outcome FROM dates) "
    "SELECT file_year, outcome, COUNT(*) AS rows, MIN(date) AS min_date, MAX(date) AS max_date, "
    "COUNT(*) FILTER (WHERE year(date) < file_year) AS late_rows FROM labelled GROUP BY file_year, outcome"
)

PREPARE_CORE_SQL = f"WITH {CORE_CTE_SQL} SELECT * FROM core"


def _failures_sql(table: str, period: str, columns: dict[str, list[str]]) -> str:
    parts = []
    for canonical, present in columns.items():
        raw = (
            ("coalesce(" + ", ".join(raw_text_sql(c) for c in present) + ")" if len(present) > 1 else raw_text_sql(present[0]))
            if present
            else "CAST(NULL AS VARCHAR)"
        )
        num = number_sql(raw)
        parts.append(
            f"SELECT '{canonical}' AS canonical, '{period}' AS period, COUNT({raw}) AS present, "
            f"COUNT(*) FILTER (WHERE {raw} IS NOT NULL AND {num} IS NULL) AS failed, "
            f"COUNT(*) FILTER (WHERE {num} < 0) AS negative FROM {table}"
        )
    return " UNION ALL ".join(parts)


_NUMERIC_SOURCES = {
    "YEAR": ["FILEYEAR"],
    "WEIGHT": ["NPWT22C"],
    "AGE": ["AGE"],
    "GROSS_WEEKLY_PAY": ["GRSSWK"],
    "HOURLY_RATE": ["HRRATE"],
    "HOURPAY": ["HOURPAY"],
    "HOURS_WORKED_WEEK": ["TOTHRS", "USUHR", "ACTHR", "SUMHRS", "TTUSHR"],
}

NUMERIC_PARSE_FAILURES_SQL = (
    _failures_sql("survey_extract_a", presets.PERIOD_A, _NUMERIC_SOURCES)
    + " UNION ALL "
    + _failures_sql("survey_extract_b", presets.PERIOD_B, _NUMERIC_SOURCES)
)
