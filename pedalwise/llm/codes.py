"""Short codes for vectors: product quantisation by cover-tree Lloyd rounds.

Vectors are cut into equal parts, and each part position learns a codebook.
A cover tree is built once per block of vectors and part position. In every
round a tree node whose nearest codebook entry stays nearest throughout its
subtree, by the triangle inequality, hands over the whole subtree: its sum
comes from cumulative sums. Only nodes where entries compete are compared
exactly and passed down to their children. All sums are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.storage import materialize
from pedalwise.operators.joins import bounded_broadcast
from pedalwise.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Scaled components stay within this, so that exact errors fit 64 bits.
LARGEST = 1 << 24
# Vectors of one block; a tree looks at all distances within its block.
BLOCK_VECTORS = 1024
TREES = "rows array<struct<vec_id: bigint, label: {label}>>, trees array<binary>"


class CoverTree(NamedTuple):
    """Distinct points in depth-first order. The subtree of node ``i`` is the
    range from ``i`` to ``ends[i]``, and no point of it is farther from the
    node than ``reach[i]``. ``node_of`` names the node of every input row."""
    points: np.ndarray
    ends: np.ndarray
    reach: np.ndarray
    counts: np.ndarray
    node_of: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray) -> CoverTree:
        """Centres of a level are farther apart than its radius and cover all
        points within it; each level halves the radius and keeps all centres."""
        points, node_of, counts = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
        n = len(points)
        distance = np.sqrt(_squared_distances(points, points).astype(np.float64))
        parent, depth = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        order = [0]
        nearest, centre = distance[0].copy(), np.zeros(n, dtype=np.int64)
        radius = nearest.max()
        while len(order) < n:
            radius /= 2
            above = centre.copy()  # the nearest centre of the level above
            while nearest[new := int(nearest.argmax())] > radius:
                parent[new], depth[new] = above[new], depth[above[new]] + 1
                order.append(new)
                closer = distance[new] < nearest
                nearest[closer], centre[closer] = distance[new][closer], new
        size, reach = np.ones(n, dtype=np.int64), np.zeros(n)
        for level in range(depth.max(), 0, -1):
            at = np.flatnonzero(depth == level)
            np.add.at(size, parent[at], size[at])
        ancestor, below = parent.copy(), np.arange(n)
        while len(below):
            np.maximum.at(reach, ancestor[below], distance[ancestor[below], below])
            below = below[depth[ancestor[below]] > 0]
            ancestor[below] = parent[ancestor[below]]
        place, free = [0] * n, [1] * n
        for node, above_node, nodes in zip(order[1:], parent[order[1:]].tolist(), size[order[1:]].tolist()):
            place[node] = free[above_node]
            free[above_node] += nodes
            free[node] = place[node] + 1
        place = np.array(place)
        back = np.argsort(place)
        return cls(points[back], np.arange(n) + size[back], reach[back], counts[back], place[node_of.ravel()])

    def dump(self) -> bytes:
        """The tree as bytes; all fields have 64 bits."""
        head = np.array([len(self.points), self.points.shape[1]], dtype=np.int64)
        return b"".join(np.ascontiguousarray(a).tobytes() for a in (head, *self))

    @classmethod
    def load(cls, data: bytes) -> CoverTree:
        n, width = np.frombuffer(data, dtype=np.int64, count=2)
        ends = np.cumsum([2, n * width, n, n, n])
        points, last, reach, counts = (data[8 * a:8 * b] for a, b in zip(ends, ends[1:]))
        return cls(np.frombuffer(points, dtype=np.int64).reshape(n, width), np.frombuffer(last, dtype=np.int64),
                   np.frombuffer(reach, dtype=np.float64), np.frombuffer(counts, dtype=np.int64),
                   np.frombuffer(data[8 * ends[-1]:], dtype=np.int64))

    def assign(self, entries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ranges of nodes with their nearest entry (ties to the lower index),
        together covering every node once."""
        found, at = [], np.zeros(1, dtype=np.int64)
        while len(at):
            squared = _squared_distances(self.points[at], entries)
            best = squared.argmin(axis=1)
            distance = np.sqrt(squared.astype(np.float64))
            nearest = distance[np.arange(len(at)), best]
            distance[np.arange(len(at)), best] = np.inf
            # The margin is far above the rounding of the square roots.
            whole = nearest + 2 * self.reach[at] + 1e-6 * (1 + nearest) < distance.min(axis=1)
            whole |= self.ends[at] == at + 1
            found.append((at, np.where(whole, self.ends[at], at + 1), best))
            at = self._children(at[~whole])
        return found

    def _children(self, at: np.ndarray) -> np.ndarray:
        """Direct children: the first follows its parent, each next one starts
        where the subtree before it ends."""
        found, child, last = [], at + 1, self.ends[at]
        while len(child):
            found.append(child)
            more = self.ends[child] < last
            child, last = self.ends[child][more], last[more]
        return np.concatenate(found) if found else at

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the rows that each entry is nearest to."""
        weighted = np.c_[self.counts, self.points * self.counts[:, None]]
        before = np.r_[np.zeros((1, weighted.shape[1]), dtype=np.int64), np.cumsum(weighted, axis=0)]
        total = np.zeros((len(entries), weighted.shape[1]), dtype=np.int64)
        for begin, end, best in self.assign(entries):
            np.add.at(total, best, before[end] - before[begin])
        return total[:, 0], total[:, 1:]

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every input row and its squared distance."""
        change = np.zeros(len(self.points) + 1, dtype=np.int64)
        for begin, end, best in self.assign(entries):
            np.add.at(change, begin, best)
            np.add.at(change, end, -best)
        code = np.cumsum(change[:-1])
        error = ((self.points - entries[code]) ** 2).sum(axis=1)
        return code[self.node_of], error[self.node_of]


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for x, y in zip(a.T, b.T):
        total += (x[:, None] - y[None, :]) ** 2
    return total


def _clean(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Usable vectors as integers, and their length made up to whole parts."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.greatest(F.least(F.floor(v * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    rows = vectors.where(x.isNotNull() & ~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), whole.alias("weights"))
    longest = rows.agg(F.max(F.size("weights"))).first()[0] or 0
    return rows, max(1, -(-longest // PARTS)) * PARTS


def _matrix(weights: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(weights), length), dtype=np.int64)
    sizes = np.diff(weights.offsets.to_numpy())
    rows[np.arange(length)[None, :] < sizes[:, None]] = weights.flatten().to_numpy()
    return rows


def _plant(rows: DataFrame, length: int) -> DataFrame:
    """Trees of every block of vectors, one per part position."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(begin, BLOCK_VECTORS)
                trees = [CoverTree.build(part).dump()
                         for part in np.split(_matrix(block.column("weights"), length), PARTS, axis=1)]
                own = pa.StructArray.from_arrays([block.column("vec_id"), block.column("label")], ["vec_id", "label"])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(own)], own), pa.array([trees], pa.list_(pa.binary()))],
                    ["rows", "trees"])

    return rows.mapInArrow(run, TREES.format(label=rows.schema["label"].dataType.simpleString()))


def _next_codebooks(planted: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One Lloyd round. What reaches the driver is one row per codebook entry."""
    width = codebooks[0].shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PARTS, len(codebooks[0])), dtype=np.int64)
        sums = np.zeros((PARTS, len(codebooks[0]), width), dtype=np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, (tree, entries) in enumerate(zip(trees, codebooks)):
                    count, total = CoverTree.load(tree.as_py()).sums(entries)
                    counts[part] += count
                    sums[part] += total
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "rows", "total"])

    totals = planted.select("trees").mapInArrow(run, "part long, entry long, rows long, total array<long>").groupBy(
        "part", "entry").agg(F.sum("rows"), *[F.sum(F.col("total")[i]) for i in range(width)])
    after = [entries.copy() for entries in codebooks]
    for part, entry, count, *total in totals.collect():
        after[part][entry] = np.array(total, dtype=np.int64) // count
    return after


def compress(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks that decode them.

    ``vectors``: ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Null vectors and those with a null or non-finite component take no
    part. Components become ``floor(4096 * x)``, limited to 2^24 either way;
    vectors shorter than the longest, and lengths that ``PARTS`` does not
    divide, are filled up with zeros. Codebooks start from the vectors with the
    smallest ids (null last, ties by content) and have fewer entries if there
    are fewer vectors. Repeated rows count as often as they occur. Returns
    ``vec_id``, ``label``, ``code`` (an entry per part) and ``error``.
    """
    rows, length = _clean(vectors)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "weights").limit(ENTRIES).select("weights").collect()
    start = np.zeros((len(first), length), dtype=np.int64)
    for row, (weights,) in zip(start, first):
        row[:len(weights)] = weights
    codebooks = np.split(start, PARTS, axis=1)
    planted = materialize(_plant(rows, length), "cover-trees")
    for _ in range(ROUNDS if first else 0):
        codebooks = _next_codebooks(planted, codebooks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, trees in zip(batch.column("rows"), batch.column("trees")):
                found = [CoverTree.load(t.as_py()).codes(entries) for t, entries in zip(trees, codebooks)]
                codes = np.stack([code for code, _ in found], axis=1)
                ids, labels = own.values.flatten()
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array(list(codes), pa.list_(pa.int64())), pa.array(sum(e for _, e in found))],
                    ["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return planted.mapInArrow(run, f"vec_id long, label {label}, code array<long>, error long"), codebooks


def codes_of_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of the stored ``embeddings`` with their errors, summed by label too."""
    coded, codebooks = compress(read_table(spark, source_dir, "embeddings"))
    coded = materialize(coded, "vector-codes")
    numbers = ",".join(str(x) for part in codebooks for entry in part for x in entry)
    by_label = bounded_broadcast(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["_label"]), "left").select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
