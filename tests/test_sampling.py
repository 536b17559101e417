"""Hash sampling and ordered heads against brute force, and independence from partitioning."""

from __future__ import annotations

import hashlib

from surveyframe.operators.ordering import first_rows
from surveyframe.operators.sampling import hashed_sample


def test_hashed_sample_is_the_smallest_keys(spark):
    rows = [(f"{10_000 + i}", 2019 + i % 6) for i in range(3000)]
    df = spark.createDataFrame(rows, "PERSON_ID string, YEAR int")
    want = sorted(rows, key=lambda r: (hashlib.md5(f"42:{r[0]}:{r[1]}".encode()).hexdigest(), r[0], r[1]))[:500]
    for parts in (1, 7):
        got = hashed_sample(df.repartition(parts), 500, ["PERSON_ID", "YEAR"]).collect()
        assert sorted((r["PERSON_ID"], r["YEAR"]) for r in got) == sorted(want)


def test_hashed_sample_keeps_all_when_small(spark):
    df = spark.createDataFrame([("1", 2019), ("2", 2020)], "PERSON_ID string, YEAR int")
    assert hashed_sample(df, 10, ["PERSON_ID", "YEAR"]).count() == 2


def test_first_rows_with_nulls_last(spark):
    rows = [(i % 5 if i % 7 else None, f"{i:05d}") for i in range(80_000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(9)
    got = [tuple(r) for r in first_rows(df, ["a", "b"], 20_000, sample_size=2000).collect()]
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))[:20_000]
    assert got == want
