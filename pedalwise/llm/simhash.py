"""SimHash near-duplicate groups found with covering bit masks.

A document's 64-bit fingerprint is the bitwise majority over the hashes of
its word shingles. Fingerprints within a small Hamming distance are linked
and linked fingerprints form groups.

For a radius ``r`` every bit position gets a non-zero label of ``r + 1`` bits
and every non-zero vector ``v`` of ``r + 1`` bits gives one mask, which keeps
the positions whose label has odd overlap with ``v``. For any ``r`` differing
positions some ``v`` overlaps evenly with all their labels, so that mask hides
every difference and the pair meets in its table: no pair within the radius
is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.components import connected_components
from pedalwise.llm.storage import materialize, read_documents

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Members of a mask bucket up to which its pairs are compared one by one;
# larger buckets are linked through shared one-bit neighbours instead.
PAIRWISE_LIMIT = 40


def _shingle_hashes(words: list[bytes], n: int) -> Iterator[int]:
    text = b" ".join(words)
    if len(words) <= n:
        return iter([xxhash.xxh64_intdigest(text, HASH_SEED)] if words else [])
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    return (xxhash.xxh64_intdigest(text[a:b - 1], HASH_SEED)
            for a, b in zip(starts, islice(starts, n, None)))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text as an unsigned 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text of fewer words than a shingle is hashed whole; null and wordless
    texts have fingerprint 0. Shingles count as often as they occur.
    """
    hashes = _shingle_hashes((text or "").encode("utf-8", "surrogatepass").lower().split(),
                             shingle_words)
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    while len(block := np.fromiter(islice(hashes, 1 << 15), dtype=np.uint64)):
        ones += np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.uint32)
        total += len(block)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keys`` (longs) and ``fp`` (the fingerprint as a signed long) per row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column("text")),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), pa.array(prints.view(np.int64))], [*keys, "fp"])

    return docs.select(*[F.col(k).cast("long") for k in keys], F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{k} long" for k in [*keys, "fp"]))


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` masks, as signed longs for 64 bits."""
    vectors = range(1, 2 ** (radius + 1))
    labels = [vectors[i % len(vectors)] for i in range(bits)]
    masks = [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2)
             for v in vectors]
    return [m - (1 << bits) if m >> (bits - 1) else m for m in masks]


def fingerprint_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Edges that connect exactly the fingerprints joined by steps of at
    most ``radius`` differing bits.

    ``prints``: distinct ``fp``. Returns ``a``, ``b``. Small buckets of a mask
    table are compared in pairs. Members of large buckets are linked through
    values that differ from them in at most ``ceil(radius / 2)`` bits: two
    fingerprints within the radius share such a value, and (for an even
    radius) two that share one are within the radius. A bucket of any size
    therefore costs a fixed number of rows per member and loses no link.
    """
    if radius not in (0, 2):
        raise ValueError("the shared-neighbour step links exactly only for a radius of 0 or 2")
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = prints.select("fp", F.explode(tables).alias("t")).select("t.mask", "t.key", "fp")
    buckets = materialize(keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("members"))
                          .where("members > 1"), "buckets")
    met = materialize(keyed.join(buckets, ["mask", "key"]), "bucket-members")
    pairs = (met.where(F.col("members") <= PAIRWISE_LIMIT)
             .groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
             .select("fps", F.explode("fps").alias("a")).select("a", F.explode("fps").alias("b"))
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)))
    flips = [0] + [(1 << i) - (1 << BITS if i == BITS - 1 else 0) for i in range(BITS)]
    near = (met.where(F.col("members") > PAIRWISE_LIMIT).select("fp").distinct()
            .select(F.col("fp").alias("a"),
                    F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(f)) for f in flips])).alias("via")))
    centres = materialize(near.groupBy("via").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n"))
                          .where("n > 1").select("via", "b"), "centres")
    return pairs.union(near.join(centres, "via").where("a <> b").select("a", "b")).distinct()


def _groups(rows: DataFrame, radius: int) -> DataFrame:
    """Near-duplicate group of every fingerprint among ``rows`` (``doc_id``,
    ``fp``): ``fp``, ``label``, which no other group has, and
    ``component_id``, the smallest ``doc_id`` of the group."""
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "prints")
    labels = connected_components(fingerprint_links(prints.select("fp"), radius))
    member = (prints.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first_id", F.coalesce("label", "fp").alias("label")))
    member = materialize(member, "members")
    groups = materialize(member.groupBy("label").agg(F.min("first_id").alias("component_id")), "groups")
    return materialize(member.join(groups, "label").select("fp", "label", "component_id"), "named")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = MAX_DISTANCE) -> DataFrame:
    """Near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Repeated rows stay
    repeated; a null id never names a group unless all its ids are null; an
    empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, shingle_words), "fingerprints")
    return rows.join(_groups(rows, radius), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                        radius: int = MAX_DISTANCE) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id.

    If several texts of a group share that id, the smallest text stays. An id
    may occur in any number of groups; each keeps its own document. A row
    without an id is ranked after all ids, by a hash of its text. Columns and
    column order are unchanged, whatever the other columns are called.
    """
    digest = F.xxhash64("text")
    text_id = digest.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), text_id).alias("doc_id"), digest.alias("digest"),
                       F.struct("text", *rest).alias("row"))
    # An id and the hash of a text find the text again without storing it.
    place = ["doc_id", "digest"]
    prints = materialize(fingerprints(rows.select(*place, "row.text"), shingle_words, place), "fingerprints")
    first = materialize(prints.join(_groups(prints, radius), "fp").where("doc_id = component_id")
                        .select(*place, "label").distinct(), "first")
    return (rows.join(first, place).groupBy("label").agg(F.min("row").alias("row"))
            .select(*[F.col(f"row.`{c}`") for c in docs.columns]))


def near_duplicates_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every row of the ``documents`` table."""
    return near_duplicate_groups(read_documents(spark, source_dir))
