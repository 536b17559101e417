"""Codes against their dictionaries; all rows are made up."""

import os

from surveyframe.operators.profile import check_codes
from surveyframe.plans.populations import validate_codes


def test_every_code_is_counted_once(spark):
    extract = spark.createDataFrame([("1", "5"), (" 1 ", None), ("2.0", None), ("-9", None), ("-8", None), ("-9", None)], "SEX string, FTPT string")
    dictionary = spark.createDataFrame([("SEX", c) for c in "123"] + [("FTPT", "1"), ("OTHER", "1"), ("SEX", "1")], "variable string, code string")
    rows = {r.variable: tuple(r)[1:] for r in check_codes(extract, dictionary, ["SEX", "FTPT"]).collect()}
    assert rows == {"SEX": (6, 0, 3, 3, ["-8", "-9"], ["3"]), "FTPT": (6, 5, 0, 1, ["5"], ["1"])}


def test_both_extracts_are_checked(spark, data_root):
    rows = validate_codes(spark, os.path.join(data_root, "odd")).collect()
    assert {(r.SOURCE_PERIOD, r.variable) for r in rows} >= {("2019-2021", "GOR9D"), ("2022-2024", "GOR9DCENSUS2021"), ("2022-2024", "HIQUAL22")}
    assert len({r.rows for r in rows if r.SOURCE_PERIOD == "2019-2021"}) == 1
    assert all(r.rows == r.missing + r.known + r.unknown for r in rows)
