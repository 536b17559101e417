"""Raw-text conversions on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from surveyframe.functions.columns import band, band_order, null_missing_token, parse_packed_date, to_code, to_number


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr).collect()]


def test_to_number_accepts_plain_numbers_only(spark):
    values = [" 783.17 ", "1,250.00", "1d", "NaN", "-9", "1e3", ".5", "12.", "abc", None, "Infinity", "\t42\t"]
    got = _one(spark, values, to_number("x"))
    assert got == [783.17, None, None, None, -9.0, 1000.0, 0.5, 12.0, None, None, None, 42.0]


def test_to_code_trims_and_drops_whole_number_point_zero(spark):
    values = [" 1 ", "47.0", "1.5", "E81000007", "-9.0", "2.00", None, "  "]
    assert _one(spark, values, to_code("x")) == ["1", "47", "1.5", "E81000007", "-9", "2.00", None, ""]


def test_any_outer_whitespace_goes(spark):
    values = ["\u00a07.0\t", "\u20287", "é 7\u3000", "~~7 ", "7\n", "~", "7 0"]
    assert _one(spark, values, to_code("x")) == ["7", "7", "é 7", "~~7", "7", "~", "7 0"]
    assert _one(spark, values, to_number("x")) == [7.0, 7.0, None, None, 7.0, None, None]


def test_packed_dates(spark):
    values = ["22012019", "8112023.0", "1012020", "31022023", "-9", "310420231", None, "29022024"]
    got = _one(spark, values, parse_packed_date("x"))
    assert got == [
        dt.date(2019, 1, 22),
        dt.date(2023, 11, 8),
        dt.date(2020, 1, 1),
        None,
        None,
        None,
        None,
        dt.date(2024, 2, 29),
    ]


def test_missing_tokens_are_exact(spark):
    values = ["NA", "na", " NA", "N/A", "NULL", "NaN", "", "x"]
    assert _one(spark, values, null_missing_token("x")) == [None, "na", " NA", None, None, None, None, "x"]


def test_age_bands_are_right_closed(spark):
    df = spark.createDataFrame([(a,) for a in [0.0, 0.5, 15.0, 15.5, 24.0, 64.0, 64.5, 100.0, 100.5, None]], "a double")
    edges, labels = (0, 15, 24, 34, 44, 54, 64, 100), ("0–15", "16–24", "25–34", "35–44", "45–54", "55–64", "65+")
    rows = df.select(band(F.col("a"), edges, labels), band_order(F.col("a"), edges)).collect()
    assert [tuple(r) for r in rows] == [
        (None, None),
        ("0–15", 1),
        ("0–15", 1),
        ("16–24", 2),
        ("16–24", 2),
        ("55–64", 6),
        ("65+", 7),
        ("65+", 7),
        (None, None),
        (None, None),
    ]
