"""Writing result tables and locating the shared output folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> str:
    """Write ``df`` to ``path``, replacing an earlier output of the same job.

    Parquet is the hand-off format between jobs; CSV (with a header) is for
    people. ``single_file`` collapses a small result into one file, for the
    inspection copies only.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
    return path


def write_preview(df: DataFrame, path: str, order_by: Sequence[Column | str], n: int = 5000) -> str:
    """Write the first ``n`` rows in a stated order as one CSV file with a header."""
    return write_table(df.orderBy(*order_by).limit(n), path, fmt="csv", single_file=True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``. A local session without that
    setting gets a fresh private folder; a cluster session without it is an
    error, because executors cannot see a machine-local folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="surveyframe-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` over the inputs at ``source``.

    The folder depends only on the job and its inputs, so a rerun replaces the
    earlier output instead of piling up copies.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "surveyframe", job, tag)
