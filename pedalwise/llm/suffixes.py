"""Exact removal of repeated byte strings with suffix intervals.

Every window of ``length`` bytes whose bytes also start earlier in the corpus
is removed. The corpus is never sorted as a whole:

1. *Anchors.* A window is assigned to the smallest hash among its short
   substrings. Equal windows pick the same anchor at the same offset, so they
   can only meet in the group of that anchor, and windows that share an anchor
   position form one *segment* of neighbouring bytes.
2. *Equal segments.* Anchors seen once drop out. Of identical segments all but
   the first are repeats as a whole; this settles copies of any number with
   map-side minima.
3. *Suffix intervals.* What is left are different segments around one anchor.
   They are laid end to end, and breadth-first backward extension on the
   Burrows-Wheeler transform splits suffix intervals by common-prefix value,
   one byte more per round, until the surviving intervals share ``length``
   bytes (``length`` is at least 33, the anchor and one more). Members of an interval after its first are repeats.

Anchors with very many different segments (a short line within countless
texts) are cut into single windows first, which step 2 then settles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.storage import materialize, read_documents

LENGTH = 100
ANCHOR_BYTES = 32
# Different segments of one anchor that share a suffix array.
VARIANT_LIMIT = 5_000
# Bytes laid end to end in one suffix array.
BLOCK_BYTES = 1 << 17
# Bytes of a text whose anchors are computed at once.
PIECE_BYTES = 1 << 22

SEGMENT = "anchor long, digest long, doc long, twin long, start long, size long"
SPAN = "doc long, twin long, start long, size long"
PLACE = ["doc", "twin", "start"]
PIECE = pa.schema([*((c, pa.int64()) for c in ["anchor", *PLACE]), ("bytes", pa.binary())])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbouring values."""
    low, span = values, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every substring of ``size`` bytes (a power of two)."""
    h, span, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while span < size:
        h = h[:-span] * np.uint64(factor) + h[span:]
        h ^= h >> np.uint64(29)
        span, factor = span * 2, (factor * factor + 2) % (1 << 64) | 1
    return h


def segments(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, start and size of the segments of a text, piece by piece.
    Texts shorter than a window have none."""
    width = length - ANCHOR_BYTES + 1
    for offset in range(0, len(data) - length + 1, PIECE_BYTES):
        part = np.frombuffer(data, dtype=np.uint8, offset=offset,
                             count=min(PIECE_BYTES + length - 1, len(data) - offset))
        hashes = substring_hashes(part, ANCHOR_BYTES)
        # The position in the low bits makes the leftmost of equal hashes win.
        low_bits = np.uint64((1 << 23) - 1)
        marked = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (window_minima(marked, width) & low_bits).astype(np.int64)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        last = np.r_[first[1:], len(chosen)]
        yield hashes[chosen[first]].view(np.int64), first + offset, (last - first + length - 1)


def _batched(parts: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Column arrays of many small parts, joined into batches of moderate size."""
    held: list[tuple] = []
    for part in parts:
        held.append(part)
        if len(held) >= 2000 or len(part[0]) >= 50_000:
            yield pa.record_batch([np.concatenate(c) for c in zip(*held)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([np.concatenate(c) for c in zip(*held)], schema=schema)


def _anchor_batches(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batched(((anchors,) for batch in batches for data in batch.column("data")
                     for anchors, _, _ in segments(data.as_py(), length)), pa.schema([("anchor", pa.int64())]))


def _segment_batches(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_64_intdigest

    def parts() -> Iterator[tuple]:
        for batch in batches:
            for doc, twin, data in zip(*(batch.column(c) for c in ("doc", "twin", "data"))):
                doc, twin, data = doc.as_py(), twin.as_py(), data.as_py()
                for anchors, starts, sizes in segments(data, length):
                    digests = np.array([digest(data[a:a + s]) for a, s in zip(starts.tolist(), sizes.tolist())],
                                       dtype=np.uint64).view(np.int64)
                    yield anchors, digests, np.full(len(anchors), doc), np.full(len(anchors), twin), starts, sizes

    return _batched(parts(), pa.schema([(c, pa.int64()) for c in ["anchor", "digest", *PLACE, "size"]]))


def repeated_windows(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that occur more than once in segments laid
    end to end, as positions and interval numbers.

    ``starts``: where each segment begins in ``data``. Windows never reach
    over the end of their segment.
    """
    symbols = np.frombuffer(data, dtype=np.uint8)
    order, classes, value = suffix_order(symbols, length)
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    transform = symbols[order - 1]
    # Where each suffix goes when the byte before it is added; a segment's
    # first byte has none before it.
    longer = rank[order - 1]
    longer[rank[starts]] = -1
    # The sort already knows the intervals of suffixes that share ``value``
    # bytes; those bytes must lie within the suffix's own segment.
    ends = np.r_[starts[1:], len(order)]
    fits = order + value <= np.repeat(ends, ends - starts)[order]
    members, interval = _repeated(np.flatnonzero(fits).astype(np.int32), _changes(classes[order[fits]]))
    for _ in range(length - value):
        place = longer[members]
        inside = place >= 0
        place, interval, byte = place[inside], interval[inside], transform[members[inside]]
        sort = np.argsort(byte, kind="stable")
        interval, byte = interval[sort], byte[sort]
        members, interval = _repeated(place[sort], _changes(interval) | _changes(byte))
    return order[members], interval


def _repeated(members: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of intervals of two or more, with interval numbers; ``opens``
    marks the first member of each interval."""
    alone = opens & np.r_[opens[1:], np.ones(min(1, len(opens)), dtype=bool)]
    return members[~alone], np.cumsum(opens, dtype=np.int32)[~alone]


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; true for the first."""
    return np.r_[np.ones(min(1, len(values)), dtype=bool), values[1:] != values[:-1]]


def suffix_order(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Suffixes sorted by at least their first ``length`` bytes, by doubling
    the sorted prefix from 7 bytes on; and the classes of suffixes that share
    the longest prefix below ``length`` met on the way, with its size."""
    n, span = len(symbols), 7
    padded = np.r_[symbols, np.zeros(span, dtype=np.uint8)].astype(np.int64)
    key = reduce(lambda k, i: k << 8 | padded[i:n + i], range(1, span), padded[:n])
    while True:
        order = np.argsort(key)
        if span >= length:
            return order, classes[:n], span // 2
        classes = np.zeros(n + span, dtype=np.int64)
        classes[order] = np.cumsum(_changes(key[order]))
        key = classes[:n] * (n + 1) + classes[span:]
        span *= 2


def _settle(rows: list[tuple], length: int) -> tuple[np.ndarray, ...]:
    """Spans of repeated windows among segments ``(anchor, doc, twin, start, bytes)``."""
    starts = np.cumsum([0, *(len(r[-1]) for r in rows)])[:-1]
    found, interval = repeated_windows(b"".join(r[-1] for r in rows), starts, length)
    owner = np.searchsorted(starts, found, side="right") - 1
    doc, twin, start = (np.array([r[i] for r in rows], dtype=np.int64) for i in (1, 2, 3))
    doc, twin, at = doc[owner], twin[owner], start[owner] + found - starts[owner]
    # The earliest member of an interval stays, also where its row is repeated.
    sort = np.lexsort((at, twin, doc, interval))
    doc, twin, at, new = doc[sort], twin[sort], at[sort], _changes(interval[sort])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[first]) | (twin != twin[first]) | (at != at[first])
    # Neighbouring windows of one text become one span.
    doc, twin, at = np.unique(np.stack([doc[later], twin[later], at[later]]), axis=1)
    edge = np.flatnonzero(_changes(doc) | _changes(twin) | _changes(at - np.arange(len(at))))
    last = np.r_[edge[1:], len(at)][:len(edge)] - 1
    return doc[edge], twin[edge], at[edge], at[last] - at[edge] + length


def _variant_batches(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by anchor; whole anchor groups fill a block."""
    def parts() -> Iterator[tuple]:
        rows: list[tuple] = []
        held, anchor = 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ["anchor", *PLACE, "bytes"])):
                if row[0] != anchor and held >= BLOCK_BYTES:
                    yield _settle(rows, length)
                    rows, held = [], 0
                anchor = row[0]
                rows.append(row)
                held += len(row[-1])
        if rows:
            yield _settle(rows, length)

    return _batched(parts(), pa.schema([(c, pa.int64()) for c in [*PLACE, "size"]]))


def _cut_batches(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the listed segments; digests of all their windows, with a null
    anchor, for segments marked ``crowded``."""
    for batch in batches:
        rows: list[tuple] = []
        for doc, twin, data, found in zip(*(batch.column(c) for c in ("doc", "twin", "data", "found"))):
            doc, twin, data = doc.as_py(), twin.as_py(), data.as_py()
            for s in found.as_py():
                start, end = s["start"], s["start"] + s["size"]
                if s["crowded"]:
                    rows += [(None, doc, twin, at, xxhash.xxh3_128_digest(data[at:at + length]))
                             for at in range(start, end - length + 1)]
                else:
                    rows.append((s["anchor"], doc, twin, start, data[start:end]))
            if len(rows) >= 20_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)], schema=PIECE)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)], schema=PIECE)


def _later_copies(found: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``found`` that repeat an earlier one with the same keys."""
    return (found.join(firsts.where("copies > 1").select(*keys, "first"), keys)
            .where(F.struct(*PLACE) != F.struct(*[F.col(f"first.{c}") for c in PLACE]))
            .select(*PLACE, "size"))


def _firsts(found: DataFrame, keys: list[str], purpose: str) -> DataFrame:
    """First place of every different segment or window."""
    return materialize(found.groupBy(*keys).agg(F.min(F.struct(*PLACE, "size")).alias("first"),
                                                F.count(F.lit(1)).alias("copies")), purpose)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes that repeat earlier ones: ``doc``, ``twin``, ``start``
    and ``size``; spans of one text may overlap.

    ``texts``: ``doc``, ``twin`` (longs that identify a text and order it) and
    ``data`` (its bytes). Rows equal in both ids count as one text.
    """
    anchors = texts.select("data").mapInArrow(partial(_anchor_batches, length), "anchor long")
    shared = materialize(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("anchor"), "anchors")
    found = materialize(texts.mapInArrow(partial(_segment_batches, length), SEGMENT).join(shared, "anchor"),
                        "segments")
    same = ["anchor", "digest"]
    firsts = _firsts(found, same, "first-segments")
    copies = _later_copies(found, firsts, same)

    variants = materialize(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"))
                           .where("variants > 1"), "variants")
    listed = (firsts.join(variants, "anchor")
              .select("anchor", "first.*", (F.col("variants") > VARIANT_LIMIT).alias("crowded"))
              .groupBy("doc", "twin")
              .agg(F.collect_list(F.struct("anchor", "start", "size", "crowded")).alias("found")))
    pieces = materialize(texts.join(materialize(listed, "listed"), ["doc", "twin"])
                         .mapInArrow(partial(_cut_batches, length),
                                     "anchor long, doc long, twin long, start long, bytes binary"), "pieces")
    windows = pieces.where("anchor is null").withColumn("size", F.lit(length).cast("long"))
    by_interval = (pieces.where("anchor is not null").repartition("anchor").sortWithinPartitions("anchor")
                   .mapInArrow(partial(_variant_batches, length), SPAN))
    return copies.union(by_interval).union(
        _later_copies(windows, _firsts(windows, ["bytes"], "first-windows"), ["bytes"]))


def _keep(data: bytes, spans: list | None) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of runs between them that went."""
    kept, runs, done = [], 0, 0
    for start, size in sorted(spans or ()):
        if start > done or not runs:
            kept.append(data[done:start])
            runs += 1
        done = max(done, start + size)
    return b"".join([*kept, data[done:]]), runs


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row as struct ``row`` with ``data`` (its text's bytes), ``kept``
    (the bytes that are no repeat) and ``runs`` (maximal removed runs)."""
    data = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64(data).alias("twin"), data.alias("data"))
    spans = materialize(repeated_spans(rows.select("doc", "twin", "data"), length)
                        .groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "size")).alias("spans")),
                        "spans")
    cut = F.udf(_keep, "kept binary, runs long")("data", "spans")
    return (rows.join(spans, ["doc", "twin"], "left").select("row", "data", cut.alias("cut"))
            .select("row", "data", "cut.*"))


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """How much of every document repeats earlier text.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept_sha256``. Earlier means a smaller ``doc_id`` (null first), or an
    earlier start in the same document. Null texts are empty. Different texts
    under one id are ordered by a hash; rows equal in id and text are one
    document and get equal results. An empty table gives an empty result.
    """
    size, kept = F.octet_length("data"), F.octet_length("kept")
    return without_repeats(docs, length).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), size.cast("long").alias("n_bytes"),
        (size - kept).cast("long").alias("n_removed"), F.col("runs").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated bytes cut from ``text``; same rows and columns.
    Bytes of a character that was cut in half go too; texts without repeats,
    null ones included, stay as they are."""
    tidy = F.udf(lambda data: bytes(data).decode("utf-8", "ignore"), "string")
    text = F.when(F.col("runs") == 0, F.col("row.text")).otherwise(tidy("kept"))
    return without_repeats(docs, length).select(
        *[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def repeats_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated bytes of every row of the ``documents`` table."""
    return repeat_report(read_documents(spark, source_dir))
