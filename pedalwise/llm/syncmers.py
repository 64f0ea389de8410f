"""Document fingerprints from closed syncmers.

A k-mer (``K`` neighbouring characters) is an anchor if the smallest hash
among its inner ``S``-character substrings lies at its first or last place.
That depends on the k-mer alone, never on its surroundings, so an edit moves
no anchor outside the edited stretch. A fingerprint keeps, for each of
``BINS`` hash ranges, the smallest anchor hash of the whole text and its place
in the order of the kept anchors. Two texts are alike as far as they share
anchors in the same order; the same paragraphs shuffled are not the same text.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.storage import read_documents
from pedalwise.llm.suffixes import window_minima

K, S = 12, 4
BINS = 64
# What is kept of an anchor: its hash from 1 on (0: none) and its place.
ANCHOR = np.dtype([("hash", ">u4"), ("place", "u1")])
NO_ID = -(1 << 63)
REPORT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def closed_syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 64-bit hashes of the anchors of a text. A text shorter
    than ``K`` characters is one anchor as a whole; an empty text has none."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if len(chars) < K:
        chars = np.r_[chars, np.zeros(K - len(chars), dtype=np.uint64)] if len(chars) else chars
        if not len(chars):
            return np.zeros(0, dtype=np.int64), chars
    n = len(chars) - S + 1
    inner = np.zeros(n, dtype=np.uint64)
    for i in range(S):
        inner = inner * np.uint64(0x100000001B3) + chars[i:n + i] + np.uint64(1)
    inner = _mix(inner)
    low = window_minima(inner, K - S + 1)
    at = np.flatnonzero((low == inner[:len(low)]) | (low == inner[K - S:]))
    whole = inner[at] * np.uint64(3) + inner[at + S] * np.uint64(5) + inner[at + 2 * S] * np.uint64(7)
    return at, _mix(whole)


def fingerprint(text: str) -> np.ndarray:
    """The smallest anchor of every bin, at its first position in the text."""
    at, hashes = closed_syncmers(text)
    low = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    # The position in the low half makes the leftmost of equal hashes win.
    np.minimum.at(low, (hashes & np.uint64(BINS - 1)).astype(np.int64),
                  (hashes >> np.uint64(33) << np.uint64(32)) | at.astype(np.uint64))
    used = np.flatnonzero(low != np.iinfo(np.uint64).max)
    bins = np.zeros(BINS, dtype=ANCHOR)
    bins["hash"][used] = (low[used] >> np.uint64(32)) + np.uint64(1)
    bins["place"][used[np.argsort(low[used] & np.uint64(0xFFFFFFFF))]] = np.arange(len(used))
    return bins


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Most shared anchors that follow one another in both texts, as a share of
    the bins used by either; 1 for equal fingerprints."""
    used = np.count_nonzero((a["hash"] != 0) | (b["hash"] != 0))
    shared = np.flatnonzero((a["hash"] == b["hash"]) & (a["hash"] != 0))
    # Longest rising run of places: the smallest end of a run of each length.
    ends: list[int] = []
    for place in b["place"][shared[np.argsort(a["place"][shared])]].tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends) / int(used) if used else 1.0


class Document(NamedTuple):
    """A text in reading order, with what is computed once of it."""
    bucket: int
    own: bool
    doc_id: int | None
    text: str
    bins: np.ndarray


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the start of the next one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted, each bucket's documents followed by the first
    document of the next bucket, which closes the chain and is not reported."""
    names = [c.split()[0] for c in REPORT.split(", ")]
    before: Document | None = None
    for batch in batches:
        rows = []
        for values in zip(*(batch.column(c) for c in ("bucket", "guest", "doc_id", "text"))):
            bucket, guest, doc_id, text = (v.as_py() for v in values)
            if guest and (before is None or not before.own or before.bucket != bucket):
                continue  # a repeat of the closing document
            now = Document(bucket, not guest, doc_id, text, fingerprint(text))
            if before is not None and before.own and before.bucket == bucket:
                new = edited(before.text, now.text)
                bins = fingerprint(new)
                rows.append((before.doc_id, len(before.text),
                             sha256(new.encode("utf-8", "surrogatepass")).hexdigest(),
                             before.bins.tobytes().hex(), bins.tobytes().hex(),
                             likeness(before.bins, bins), likeness(before.bins, now.bins)))
            before = now
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64())
                                              for i, c in enumerate(zip(*rows))], names)


def _bucket(bounds: list[int], key: int, digest: int) -> int:
    """The range of a row. An id that fills several ranges stands in ``bounds``
    as often; its rows are dealt out by the hash of their text."""
    first, parts = bisect_left(bounds, key), bisect_right(bounds, key) - bisect_left(bounds, key)
    return first + max(parts - 1, 0) - ((digest + (1 << 63)) * parts >> 64)


def _places(bounds: list[int], guests: dict[tuple[int, int], int], key: int, digest: int) -> list[tuple[int, bool]]:
    own = [(_bucket(bounds, key, digest), False)]
    return own + [(guests[key, digest], True)] if (key, digest) in guests else own


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited versions.

    The next document is the one with the next smaller id, nulls last; after
    the last comes the first. Rows that share an id are ordered by a hash of
    their text. Null texts are empty. Columns: see ``REPORT``.

    Rows are cut into ranges of about equal counts, each read in order by one
    task; only the first document of each range is sent twice, to the range
    that ends where it begins.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                        F.xxhash64(text).alias("digest"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    bounds = sorted(cuts or [])
    bucket = F.udf(partial(_bucket, bounds), "int")
    # Rows run from high to low ids and from low to high hashes.
    tops = sorted((r["bucket"], r["top"]["key"], ~r["top"]["turned"]) for r in keyed.select("key", "digest").groupBy(
        bucket("key", "digest").alias("bucket")).agg(
        F.max(F.struct("key", F.bitwise_not("digest").alias("turned"))).alias("top")).collect())
    guests = {(key, digest): tops[(i + 1) % len(tops)][0] for i, (_, key, digest) in enumerate(tops)}
    places = F.udf(partial(_places, bounds, guests), "array<struct<bucket int, guest boolean>>")
    return (keyed.select("doc_id", "text", "key", "digest", F.explode(places("key", "digest")).alias("place"))
            .select("place.*", "doc_id", "text", "key", "digest")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "guest", F.desc("key"), "digest")
            .select("bucket", "guest", "doc_id", "text").mapInArrow(_report, REPORT))


def fingerprints_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every row of the ``documents`` table."""
    return fingerprint_report(read_documents(spark, source_dir))
