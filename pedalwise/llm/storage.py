"""Reading corpus tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.sources.tables import read_table, shared_dir

# Text handed to a Python process at once. The default of 64 MB is held several
# times over, by the JVM and by Python, for every core of an executor.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def limit_batches(spark: SparkSession) -> None:
    """Hold the session's Arrow batches to ``BATCH_BYTES``. Called before texts
    are read, as results are often computed after the job's function returned."""
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if size(spark.conf.get(BATCH_SETTING)) > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, f"{BATCH_BYTES}b")


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that ``materialize`` writes within the block at its
    end. Paths taken out of the yielded list stay."""
    steps: list[str] = []
    token = _steps.set(steps)
    try:
        yield steps
    finally:
        _steps.reset(token)
        for path in steps:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from a stored table: a lost executor costs a
    re-read, not a recomputation, and a join can split skewed keys because
    neither side arrives already partitioned.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"
    if (steps := _steps.get()) is not None:
        steps.append(path)
    limit_batches(spark)
    df.write.option("compression", "zstd").parquet(path)
    # Shuffle files of the finished step go once the JVM drops their handles.
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows made by the driver. Unlike a plain list of rows, an
    Arrow table needs no Python processes on the executors."""
    declared = T.StructType.fromDDL(schema)
    if not rows:
        return spark.createDataFrame([], declared)
    return spark.createDataFrame(pa.table([pa.array(column) for column in zip(*rows)], declared.names), declared)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored ``documents`` table."""
    limit_batches(spark)
    return read_table(spark, source_dir, "documents")


def remainder_bucket(id_col: str, buckets: int = 5) -> F.Column:
    """``crc32`` of the id's decimal text modulo ``buckets``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % buckets


def within_smallest_hashes(id_col: str, wanted: int | F.Column, rows: int | F.Column) -> F.Column:
    """Whether ``xxhash64`` of an id is low enough to be among the ``wanted``
    smallest of ``rows`` rows, with room for four times as many. Ahead of an
    exact choice by hash, this keeps what reaches one task bounded."""
    share = F.least(F.lit(1.0), F.lit(4.0) * wanted / rows)
    return F.xxhash64(id_col) <= F.lit(-2.0 ** 63) + share * F.lit(2.0 ** 64)
