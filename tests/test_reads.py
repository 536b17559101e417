"""Queries that use the core table several times convert its raw text only once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveyframe import presets
from surveyframe.plans import forecasting, modelling


@pytest.fixture
def counted(spark):
    """A small core table, and how many of its rows were read."""
    read = spark.sparkContext.accumulator(0)

    def seen(age: float) -> float:
        read.add(1)
        return age

    codes = [*presets.BASE_CATEGORIES, "FULLTIME_PARTTIME", "OUTCOME_STATUS", "LABOUR_STATUS"]
    people = spark.range(48).select(
        F.col("id").cast("string").alias("PERSON_ID"),
        (2021 + F.col("id") % 4).cast("int").alias("YEAR"),
        F.make_date(2021 + F.col("id").cast("int") % 4, F.lit(12), F.lit(1)).alias("REF_DATE"),
        F.lit(1.0).alias("WEIGHT"),
        *[(1 + F.col("id") % 2).cast("string").alias(c) for c in codes],
    )
    return people.withColumn("AGE", F.udf(seen, "double")(20.0 + F.length("PERSON_ID"))), read


def test_training_statistics(spark, counted, monkeypatch):
    core, read = counted
    monkeypatch.setattr(modelling, "_core", lambda *_: core)
    fills = {r["feature"]: r["fill"] for r in modelling.training_fill_values(spark, "fills").collect()}
    assert (fills["AGE"], fills["YEAR"], fills["SEX"]) == ("22", "2022", "1")
    assert read.value == core.count()


def test_vocabulary(spark, counted, monkeypatch):
    core, read = counted
    monkeypatch.setattr(modelling, "_core", lambda *_: core)
    found = {(r["value"], r["train_rows"]) for r in modelling.one_hot_vocabulary(spark, "words").collect() if r["feature"] == "SEX"}
    assert found == {("1", 24), ("2", 12)}
    assert read.value == core.count()


def test_employment_classifier(spark, counted, monkeypatch):
    core, read = counted
    monkeypatch.setattr(modelling, "_core", lambda *_: core)
    found = modelling.employment_classifier(spark, "employment").collect()
    assert len(found) == 48 and all(r["prediction"] == r["label"] for r in found)
    assert read.value == core.count()


def test_regional_backtest(spark, counted, monkeypatch):
    core, read = counted
    series = core.where("AGE > 0").groupBy("REGION_CODE", F.col("REF_DATE").alias("month")).agg(F.avg("YEAR").alias("rate"))
    monkeypatch.setattr(forecasting, "_regional_series", lambda *_: series)
    found = forecasting.persistence_backtest_mae(spark, "series").collect()
    assert sorted(tuple(r) for r in found) == [("1", 0, None), ("2", 1, 2.0)]
    assert read.value == core.count()
