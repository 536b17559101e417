"""Linked people, pay growth and area codes on small made-up core tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyframe.plans import histories

PERSON = "PERSON_ID string, YEAR int, SEX string, AGE double, LABOUR_STATUS string"


def test_contradictions_are_named_and_set_aside(spark, tmp_path):
    rows = [
        ("sound", 2019, "1", 30.0, "1"), ("sound", 2021, None, 33.0, None), ("sound", 2019, "1", 30.0, "1"),
        ("twice", 2019, "1", 30.0, "1"), ("twice", 2019, "1", 31.0, "2"),
        ("sex", 2019, "1", 30.0, "1"), ("sex", 2020, "2", 31.0, "1"),
        ("younger", 2019, "1", 30.0, "1"), ("younger", 2020, "1", None, "1"), ("younger", 2021, "1", 29.0, "1"),
        ("leap", 2019, "1", 30.0, "1"), ("leap", 2020, "1", 33.0, "1"),
        ("all", 2019, "1", 30.0, "1"), ("all", 2019, "2", 32.0, "1"), ("lost", None, "1", 30.0, "1"),
    ]
    found = {r["PERSON_ID"]: r for r in histories.link_job(spark.createDataFrame(rows, PERSON), str(tmp_path)).collect()}
    assert {p: r["problems"] for p, r in found.items()} == {
        "sound": [], "twice": ["repeated year"], "sex": ["sex"], "younger": ["age"], "leap": ["age"],
        "all": ["repeated year", "sex", "age"],
    }
    assert found["sound"][1:4] == (2, [2019, 2021], ["1", None])
    assert found["twice"]["statuses"] == [None]
    assert spark.read.parquet(f"{tmp_path}/panel").count() == 2
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 11


def test_own_growth_equals_least_squares_with_person_constants(spark):
    draw = np.random.default_rng(3)
    rows = [(f"p{draw.integers(30)}", int(draw.integers(2019, 2023)), float(draw.uniform(100, 900))) for _ in range(150)]
    rows += [("a", 2030, 100.0), ("a", 2031, 150.0), ("once", 2019, 1e6), ("none", 2019, 0.0)]
    core = spark.createDataFrame(rows, "PERSON_ID string, YEAR int, GROSS_WEEKLY_PAY double")
    got = {r["YEAR"]: r for r in histories.pay_growth(core).collect()}

    used = [r for r in rows if r[1] < 2030 and r[2] > 0]
    people, years = sorted({r[0] for r in used}), [2020, 2021, 2022]
    design = np.array([[p == q for q in people] + [y == z for z in years] for p, y, _ in used], float)
    want = np.linalg.lstsq(design, np.log([r[2] for r in used]), rcond=None)[0][-3:]
    assert [got[y]["own_growth_pct"] for y in years] == pytest.approx(list(100 * np.expm1(want)))
    assert got[2019]["own_growth_pct"] == got[2019]["overall_growth_pct"] == 0
    assert got[2031]["own_growth_pct"] is None and got[2031]["linked_persons"] == 1
    logs = {y: [math.log(p) for _, z, p in rows if z == y and p > 0] for y in (2019, 2022)}
    assert got[2022]["overall_growth_pct"] == pytest.approx(100 * math.expm1(np.mean(logs[2022]) - np.mean(logs[2019])))


def test_own_growth_without_anyone_surveyed_twice(spark):
    core = spark.createDataFrame([("a", 2019, 10.0), ("b", 2020, 20.0)], "PERSON_ID string, YEAR int, GROSS_WEEKLY_PAY double")
    assert [tuple(r)[:4] for r in histories.pay_growth(core).collect()] == [(2019, 1, 0, 0.0), (2020, 1, 0, None)]
    assert histories.pay_growth(core.where("YEAR > 2020")).count() == 0


def test_replaced_codes_are_followed_to_the_one_in_use(spark, tmp_path):
    held = {  # made-up area codes by person and year
        "p": ["A", "B", "C"], "q": ["A", "B", "C"], "r": ["A", "X", "C"], "s": ["D", None, "C"], "t": ["E", "B", None], "u": ["E", "X", "X"],
    }
    rows = [(p, 2019 + i, code) for p, codes in held.items() for i, code in enumerate(codes)] * 2
    core = spark.createDataFrame(rows, "PERSON_ID string, YEAR int, ITL3_CODE string")
    got = {r["code"]: tuple(r)[2:] for r in histories.code_successors(core, str(tmp_path), ("ITL3_CODE",)).collect()}
    assert got == {
        "A": (2019, "B", 3, 2, "C"), "B": (2020, "C", 2, 2, "C"), "D": (2019, None, 0, 0, None), "E": (2019, "B", 2, 1, "C"),
    }


def test_changes_of_an_area_read_the_core_table_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def seen(weight: float) -> float:
        read.add(1)
        return weight

    rows = [(str(i), year, "A", "1" if i < working else "2") for year, working in ((2019, 6), (2020, 3)) for i in range(12)]
    core = spark.createDataFrame(rows, "PERSON_ID string, YEAR int, ITL3_CODE string, LABOUR_STATUS string")
    core = core.withColumn("WEIGHT", F.udf(seen, "double")(F.lit(1.0) + 0 * F.col("YEAR")))
    (found,) = histories.employment_changes(core, str(tmp_path)).collect()
    assert (found["YEAR"], found["persons"], found["rate"], found["change"]) == (2020, 12, 25.0, -25.0)
    # Each of the two uses of the weight, in the filter and in the sums, may call the function.
    assert read.value <= 2 * len(rows)
