"""Byte-limited shards by extendible hashing.

A row's key hash, written as bits, is followed through a directory: a shard
holds all rows that share its prefix, and only a shard over the byte limit is
split on one more bit. Small shards keep short prefixes, so growth splits a
few shards instead of reshuffling all. After the 64 bits of the key come the
bits of the whole row and then of its place, so a key (or a row repeated) that
is larger than a shard is split as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.llm.storage import materialize, read_documents
from pedalwise.sources.tables import new_work_dir

SHARD_BYTES = 16 << 20
# Bits by which the directory is extended in one pass over the data.
STEP = 12


def _bits(*columns: F.Column | str) -> F.Column:
    return F.lpad(F.bin(F.xxhash64(*columns)), 64, "0")


def _split(cells: DataFrame, depth: int, limit: int) -> DataFrame:
    """Shard of every directory cell: its shortest prefix beyond ``depth``
    bits that fits the limit, or null if even the cell does not."""
    prefixes = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))).alias("length"))
    prefixes = prefixes.withColumn("prefix", F.expr("left(cell, length)"))
    fits = prefixes.groupBy("length", "prefix").agg(F.sum("bytes").alias("total")).where(F.col("total") <= limit)
    found = (prefixes.join(fits, ["length", "prefix"])
             .groupBy("cell").agg(F.min(F.struct("length", "prefix", "total")).alias("s")))
    return cells.select("cell").join(found, "cell", "left").select("cell", F.col("s.prefix").alias("shard"))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column is called so."""
    while name.lower() in map(str.lower, taken):
        name += "_"
    return name


def assign_shards(rows: DataFrame, key: str, size: F.Column | str, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with a last column ``shard``, the bit prefix of its shard. If the
    rows have a column of this name, the new one is called ``shard_``.

    ``size`` is the number of bytes of a row (null: 0). The rows of a shard add
    up to at most ``limit`` bytes. A row that is larger by itself gets a shard
    of its own. One shard with the empty prefix holds everything if it fits.
    """
    names = [F.col(f"`{c}`") for c in rows.columns]
    packed = rows.select(F.struct(*names).alias("row"), F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)).cast("long").alias("bytes"),
                         F.concat(_bits(key), _bits(*names), _bits(F.monotonically_increasing_id())).alias("bits"))
    packed = materialize(packed, "rows-to-shard")  # also fixes the place of each row
    done = packed.where(F.col("bytes") > limit).select("row", F.col("bits").alias("shard"))
    open_, depth = packed.where(F.col("bytes") <= limit), 0
    while True:
        cell = F.left("bits", F.lit(depth + STEP))
        cells = materialize(open_.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("bytes")), "cells")
        # Only cells of prefixes still too large get here, so each is split on.
        directory = materialize(_split(cells, depth, limit), "directory")
        found = open_.withColumn("cell", cell).join(directory, "cell")
        done = done.union(found.where("shard is not null").select("row", "shard"))
        if directory.where("shard is null").isEmpty():
            return done.select("row.*", F.col("shard").alias(free_name("shard", rows.columns)))
        open_, depth = found.where("shard is null").select("row", "bytes", "bits"), depth + STEP


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` as Parquet, one folder ``shard=<prefix>`` per shard, and
    return the stored rows with their shard as ``assign_shards`` does. ``limit``
    counts bytes of text."""
    shard = free_name("shard", docs.columns)
    assign_shards(docs, "doc_id", F.octet_length("text"), limit).repartition(shard).write.partitionBy(shard).parquet(path)
    # The declared type keeps leading zeros; an empty prefix is stored as null.
    stored = docs.sparkSession.read.schema(T.StructType([*docs.schema.fields, T.StructField(shard, T.StringType())]))
    return stored.parquet(path).withColumn(shard, F.coalesce(shard, F.lit("")))


def shards_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ``documents`` table in shards to a fresh folder; ``doc_id``,
    ``n_bytes`` and ``shard`` of every stored row."""
    stored = write_shards(read_documents(spark, source_dir), f"{new_work_dir(spark, 'shards')}/documents")
    return stored.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
