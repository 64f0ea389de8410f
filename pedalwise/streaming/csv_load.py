"""Incremental load of trip CSV files from a growing folder.

The folder is watched as a stream of file names, one row per file, whose
checkpoint remembers the names already loaded. The files of each micro-batch
are read and parsed together, and written once under the batch's number, so a
run that stopped resumes without losing or repeating a file. A file rewritten
under its old name is not loaded again. A full reload uses a new checkpoint and
a new target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.sources.landing import file_lines, split_lines
from pedalwise.sources.schemas import RAW_TRIP_SCHEMA, TRIP_COLUMNS
from pedalwise.sources.tables import path_exists
from pedalwise.streaming.trip_stream import write_batch_once

# Names brought to the driver at once.
FILES_PER_BATCH = 1000
LINES = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("source_file", T.StringType()),
                      T.StructField("well_formed", T.BooleanType()), T.StructField("batch", T.LongType())])
# Only the path is read, never the content.
NAMES = "path string, modificationTime timestamp, length long, content binary"
FILES = "source_file string, run string, batch long"


def load_new_csv_files(spark: SparkSession, csv_folder: str, target_dir: str, checkpoint_dir: str, run: str) -> None:
    """Append the lines of every file not loaded before, then stop. ``run``
    labels what this call loads."""
    target = target_dir.rstrip("/")

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.select("path").collect()]
        if paths:
            write_batch_once(split_lines(file_lines(spark, *paths), TRIP_COLUMNS), f"{target}/lines", batch_id)
            # Names go last: a file counts as loaded once its lines are complete.
            write_batch_once(batch.select("source_file", F.lit(run).alias("run")), f"{target}/files", batch_id)

    (spark.readStream.format("binaryFile").schema(NAMES).option("recursiveFileLookup", True)
     .option("maxFilesPerTrigger", FILES_PER_BATCH).load(csv_folder).select("path", F.col("_metadata.file_path").alias("source_file"))
     .writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(load)
     .trigger(availableNow=True).start().awaitTermination())


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def loaded_files(spark: SparkSession, target_dir: str) -> DataFrame:
    """``source_file``, ``run`` and ``batch`` of every loaded file."""
    return _read(spark, f"{target_dir.rstrip('/')}/files", FILES)


def loaded_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every loaded line, split by position, with its verdict ``well_formed`` and
    its ``batch``."""
    return _read(spark, f"{target_dir.rstrip('/')}/lines", LINES)


def loaded_trips(spark: SparkSession, target_dir: str) -> DataFrame:
    """The raw trip table: all well-formed lines loaded so far."""
    return loaded_lines(spark, target_dir).filter("well_formed").drop("well_formed", "batch")
