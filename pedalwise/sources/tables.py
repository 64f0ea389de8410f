"""Access to stored tables and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that identify a raw row by its place in storage: the file and the
# row's index inside it. Both are stable across re-reads and task retries.
ROW_ID_COLUMNS = ("_row_file", "_row_index")


def table_path(source_dir: str, name: str) -> str:
    """Path of a stored Parquet table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table by name."""
    return spark.read.parquet(table_path(source_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster's default
    parallelism (for example one large unsplittable file) over that many
    tasks. Inputs that already have enough splits are returned unchanged,
    so no extra shuffle is added at scale."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_growing_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table that grows with the data (trips, landing lines), spread
    over at least the default parallelism."""
    return spread(read_table(spark, source_dir, name))


def read_table_with_row_ids(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table adding a stable identity per row.

    The identity comes from the file's own metadata (path and row index), so
    a recomputed partition yields the same ids; unlike
    ``monotonically_increasing_id`` it never depends on how tasks ran.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    return spread(df.select(
        "*",
        F.col("_metadata.file_path").alias(ROW_ID_COLUMNS[0]),
        F.col("_metadata.row_index").alias(ROW_ID_COLUMNS[1]),
    ))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that write side tables or streaming state put them below it, never
    in a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    path = f"{shared_dir(spark)}/pedalwise/{purpose}-{uuid.uuid4().hex[:12]}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder below ``folder`` and return the stored rows.
    What earlier runs stored there stays as it is."""
    path = new_folder(folder)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_step(df: DataFrame, purpose: str) -> DataFrame:
    """Store an intermediate result that several later steps read."""
    return store(df, new_work_dir(df.sparkSession, purpose))


def new_folder(parent: str) -> str:
    """A path below ``parent`` that no other run uses."""
    return f"{parent.rstrip('/')}/{uuid.uuid4().hex[:12]}"


def name_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Let the catalog table ``name`` stand for the Parquet files in ``path``.

    Only the catalog changes. A table of this name whose columns differ is
    renamed and kept.
    """
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == [(f.name, f.dataType.simpleString()) for f in schema]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        return spark.table(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_until_{uuid.uuid4().hex[:12]}")
    return spark.catalog.createTable(name, path, "parquet", schema)


def publish(df: DataFrame, name: str, base_dir: str) -> DataFrame:
    """Store a dataset as the catalog table ``name``, with its files below
    ``base_dir/name``, and return the stored rows. Other sessions of the
    catalog read it with ``spark.table(name)``.

    All files are written before the name moves to them. Until then, and if the
    write fails, the name keeps the rows it had.
    """
    path = new_folder(f"{base_dir.rstrip('/')}/{name}")
    df.write.parquet(path)
    return name_table(df.sparkSession, name, path, df.schema)


def publish_run(df: DataFrame, name: str) -> DataFrame:
    """``publish`` into the shared work folder."""
    return publish(df, name, f"{shared_dir(df.sparkSession)}/pedalwise/datasets")


def rewrite_folders(rows: DataFrame, path: str, by: str) -> None:
    """Rewrite the folders of the ``by`` values in ``rows``, and no others, of a
    table stored in one folder per value of ``by``."""
    (rows.repartition(by).write.partitionBy(by).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported store."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if not yet done."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
