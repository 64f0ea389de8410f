"""Exact top-k search by term-at-a-time accumulation.

A vector component is a term. Candidates are kept in blocks of postings: per
term, the vectors that have it and their weights. Query terms scatter their
weighted postings into one dense array of scores per query; each block then
selects its k best and the blocks' winners are merged. Every score is an exact
integer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pedalwise.sources.tables import read_table

TOP = 10
SCALE = 1024
QUERY_STEP = 100
BLOCK_QUERIES = 2048
BLOCK_VECTORS = 4096
# Queries whose score arrays are held at once.
SCORED_AT_ONCE = 128
BLOCK = "ids binary, weights binary, terms int"


def _pack(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``size`` vectors in order of their ids, as raw arrays."""
    ids: list[int] = []
    vectors: list[np.ndarray] = []

    def block() -> pa.RecordBatch:
        terms = max(map(len, vectors))
        weights = np.zeros((len(vectors), terms), dtype=np.int64)
        for i, v in enumerate(vectors):
            weights[i, :len(v)] = v
        order = np.argsort(ids, kind="stable")
        return pa.RecordBatch.from_arrays(
            [pa.array([np.array(ids, dtype=np.int64)[order].tobytes()]), pa.array([weights[order].tobytes()]),
             pa.array([terms], pa.int32())], ["ids", "weights", "terms"])

    for batch in batches:
        for vec_id, weights in zip(batch.column("vec_id"), batch.column("weights")):
            ids.append(vec_id.as_py())
            vectors.append(weights.values.to_numpy(zero_copy_only=False))
            if len(ids) == size:
                yield block()
                ids, vectors = [], []
    if ids:
        yield block()


def postings(weights: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per term the vectors that have it and their weights."""
    found = []
    for column in weights.T:
        ids = np.flatnonzero(column)
        found.append((ids, column[ids]) if len(ids) < len(column) else (slice(None), column.copy()))
    return found


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, weights: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number of the query, vector id and score of each query's ``k`` best
    in a block whose ids ascend; vectors with the query's id are left out."""
    n, lists = len(ids), postings(weights)
    rows, found, scores = [], [], []
    for begin in range(0, len(queries), SCORED_AT_ONCE):
        part = queries[begin:begin + SCORED_AT_ONCE]
        total = np.zeros((len(part), n), dtype=np.int64)
        for term, (at, posted) in enumerate(lists[:part.shape[1]]):
            asking = np.flatnonzero(part[:, term])
            for q in asking:
                total[q, at] += part[q, term] * posted
        own = query_ids[begin:begin + len(part), None] == ids[None, :]
        total[own] = np.iinfo(np.int64).min
        take = min(k, n)
        last = np.partition(total, n - take, axis=1)[:, n - take, None]
        # All above the last score taken, then the smallest ids that have it.
        above, level = total > last, total == last
        room = take - np.count_nonzero(above, axis=1)[:, None]
        row, best = np.nonzero((above | level & (np.cumsum(level, axis=1) <= room)) & ~own)
        rows.append(row + begin)
        found.append(ids[best])
        scores.append(total[row, best])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def _matrix(block: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block[f"{prefix}ids"], dtype=np.int64)
    return ids, np.frombuffer(block[f"{prefix}weights"], dtype=np.int64).reshape(len(ids), -1)


def search(vectors: DataFrame, is_query: F.Column, k: int = TOP) -> DataFrame:
    """The ``k`` best partners of every query among all vectors.

    ``vectors``: ``vec_id`` and ``embedding``; other columns are ignored.
    Components become ``floor(1024 * x)``. Vectors without an id, null ones and
    those with a null or non-finite component take no part; shorter vectors
    lack the terms they do not reach. Rows with the query's own id are no
    candidates, and repeated query rows are answered once. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id.

    The query set meets all vectors block by block; neither passes through
    the driver.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    clean = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v * SCALE).cast("long")).alias("weights"))
    asked = clean.where(is_query).distinct()
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    queries = asked.repartition(blocks).mapInArrow(lambda b: _pack(b, BLOCK_QUERIES), BLOCK)
    candidates = clean.mapInArrow(lambda b: _pack(b, BLOCK_VECTORS), BLOCK)
    pairs = candidates.repartition(spark_tasks(vectors.sparkSession)).crossJoin(
        queries.select(*[F.col(c).alias(f"query_{c}") for c in ("ids", "weights", "terms")]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                query_ids, asked_weights = _matrix(pair, "query_")
                row, vec_id, score = best_of_block(query_ids, asked_weights, *_matrix(pair), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(vec_id), pa.array(score)], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(run, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def spark_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def neighbours_of_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best partners of every hundredth row of ``embeddings`` among all rows."""
    return search(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
