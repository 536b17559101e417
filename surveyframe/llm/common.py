"""Helpers shared by the corpus operators: reading texts, scratch tables, per-text Python work."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from surveyframe.sources.sinks import shared_dir

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
}

# Rows handled between two output batches: bounds the Python objects alive at once.
ROWS_AT_ONCE = 256


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path of this run in the cluster's shared folder."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage with a copy that outlives any executor, so nothing that
    reads it later repeats the work before it.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_batches(df: DataFrame, make: Callable[[], Callable], columns: str) -> DataFrame:
    """Apply a Python function to the rows of ``df``, some hundred at a time.

    ``make`` runs once per task and returns the function, which takes one list
    per input column and returns the rows, as tuples of the values that
    ``columns`` ("name type, ...") describes. It may return any number of rows.
    """
    fields = [c.split() for c in columns.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = each(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns))
                values = zip(*rows) if rows else [()] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

    return df.mapInArrow(run, columns)


def map_texts(df: DataFrame, make: Callable[[], Callable], columns: str) -> DataFrame:
    """Apply a Python function to every row of ``df``; it takes a row's values and returns one output row."""

    def rows() -> Callable:
        each = make()
        return lambda *lists: [each(*row) for row in zip(*lists)]

    return map_batches(df, rows, columns)
