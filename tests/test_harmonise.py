"""Harmonisation of drifted layouts on small hand-made extracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveyframe.operators.harmonise import CanonicalColumn, MappingSpec, harmonise_extracts, mapping_lineage
from surveyframe.operators.profile import duplicate_rows
from surveyframe.plans.core import SurveyInputs
from surveyframe.sources.extracts import label_extract, stack_extracts, upper_case_columns

SPEC = MappingSpec(
    columns=(
        CanonicalColumn("PERSON_ID", "code", False, ("IDREF",)),
        CanonicalColumn("YEAR", "number", True, ("FILEYEAR",)),
        CanonicalColumn("REGION_CODE", "code", False, ("GOR9D", "GOR9DCENSUS2021")),
        CanonicalColumn("HOURS_WORKED_WEEK", "number", False, ("TOTHRS", "USUHR")),
        CanonicalColumn("HOURLY_RATE", "number", False, ("HRRATE",)),
    ),
    output_order=("PERSON_ID", "SOURCE_PERIOD", "YEAR", "REGION_CODE", "HOURLY_RATE", "HOURS_WORKED_WEEK", "ESTIMATED_WEEKLY_PAY"),
)


def _extracts(spark):
    a = spark.createDataFrame(
        [(1, "2019", " E1 ", "0", "40", "10"), (2, "2020", "NA", "NA", "37.5", "x"), (2, "2020", "NA", "NA", "37.5", "x")],
        "idref bigint, fileyear string, GOR9d string, TOTHRS string, USUHR string, HRRATE string",
    )
    b = spark.createDataFrame(
        [(3, "2022.0", "E2", "150", None, "12.5"), (4, "2023", None, None, "20", None)],
        "IDREF bigint, FILEYEAR string, GOR9dcensus2021 string, TOTHRS string, USUHR string, HRRATE string",
    )
    return [("p1", label_extract(a, "p1")), ("p2", label_extract(b, "p2"))]


def test_coalesce_before_convert_and_ranges(spark):
    core = harmonise_extracts([df for _, df in _extracts(spark)], SPEC)
    rows = sorted(tuple(r) for r in core.collect())
    assert rows == [
        ("1", "p1", 2019, "E1", 10.0, None, None),  # a zero in the first source hides the second
        ("2", "p1", 2020, None, None, 37.5, None),
        ("2", "p1", 2020, None, None, 37.5, None),  # repeated rows stay
        ("3", "p2", 2022, "E2", 12.5, None, None),  # over 100 hours is out of range
        ("4", "p2", 2023, None, None, 20.0, None),
    ]


def test_lineage_counts_sources(spark):
    rows = {(r["period"], r["canonical"]): r for r in mapping_lineage(_extracts(spark), SPEC).collect()}
    assert rows[("p1", "REGION_CODE")]["raw_used"] == "GOR9D"
    assert rows[("p2", "REGION_CODE")]["raw_used"] == "GOR9DCENSUS2021"
    assert rows[("p1", "REGION_CODE")]["supplied_rows"] == 1
    assert rows[("p2", "HOURS_WORKED_WEEK")]["supplied_rows"] == 2
    assert rows[("p2", "HOURS_WORKED_WEEK")]["used_first"] == 1


def test_upper_case_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "age int, AGE int")
    with pytest.raises(ValueError):
        upper_case_columns(df)


def test_stack_fills_absent_columns(spark):
    stacked = stack_extracts([df for _, df in _extracts(spark)], ["IDREF", "FILEYEAR"])
    assert stacked.columns[:2] == ["IDREF", "FILEYEAR"]
    assert stacked.columns[-1] == "SOURCE_PERIOD"
    assert stacked.where("GOR9DCENSUS2021 IS NOT NULL").count() == 1
    assert stacked.count() == 5


def test_duplicate_rows_treat_nulls_as_equal(spark):
    rows = [("p", 1, None), ("p", 1, None), ("p", 1, None), ("p", 2, "x"), ("q", 2, "x"), ("q", 2, "x"), ("q", None, None)]
    df = spark.createDataFrame(rows, "g string, a int, b string")
    got = {r["g"]: r["duplicate_rows"] for r in duplicate_rows(df, ["g"]).collect()}
    assert got == {"p": 2, "q": 1}


def test_duplicate_rows_read_every_row_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(value: str) -> str:
        read.add(1)
        return value

    rows = [("x", None), (None, "x"), ("x", "y"), ("y", "x"), ("x", "y"), ("xy", ""), ("", "xy")]
    df = spark.createDataFrame(rows, "a string, b string").withColumn("c", F.udf(seen)(F.lit("z")))
    assert [r["duplicate_rows"] for r in duplicate_rows(df).collect()] == [1]
    assert read.value == len(rows)


def test_the_core_table_runs_as_compiled_code(spark, tmp_path):
    limit = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(limit)
    SurveyInputs.from_folder(spark, str(tmp_path))  # reads nothing yet
    assert int(spark.conf.get(limit)) <= 8000
