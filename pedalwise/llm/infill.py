"""Fill-in-middle samples: cut a text in three and put the middle last.

Cuts fall between units, which are words of A to Z or single other
characters. Every byte of a text belongs to one of four classes, kept in a
wavelet matrix of two bit levels with rank counts. Ranks tell how many
characters and how many units any stretch holds; bisection on them finds the
byte at which a given unit starts. One matrix serves all texts of a batch.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.storage import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
# Byte classes. A character is one byte of the last three classes.
INSIDE_CHARACTER, INSIDE_WORD, WORD_START, OTHER = range(4)
# Bytes of text behind one matrix; a longer text has one of its own.
BLOCK_BYTES = 4 << 20
CUTS = "units long, first long, second long"


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of every UTF-8 byte; ``starts`` are the places where texts begin."""
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")) & (data < 0x80)
    follows = np.r_[False, letter[:-1]] if len(data) else letter
    follows[starts[starts < len(data)]] = False
    classes = np.where(letter, np.where(follows, INSIDE_WORD, WORD_START), OTHER).astype(np.uint8)
    classes[(data & 0xC0) == 0x80] = INSIDE_CHARACTER
    return classes


class WaveletMatrix:
    """Rank of any class before any position, in two steps whatever the length."""

    LEVELS = (1, 0)

    def __init__(self, classes: np.ndarray):
        self.ones, self.zeros = [], []
        for level in self.LEVELS:
            bit = (classes >> level) & 1
            self.ones.append(np.r_[0, np.cumsum(bit, dtype=np.int64)])
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            classes = np.concatenate([classes[bit == 0], classes[bit == 1]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position."""
        begin = np.zeros_like(at)
        for level, ones, zeros in zip(self.LEVELS, self.ones, self.zeros):
            if symbol >> level & 1:
                begin, at = zeros + ones[begin], zeros + ones[at]
            else:
                begin, at = begin - ones[begin], at - ones[at]
        return at - begin

    def units(self, at: np.ndarray) -> np.ndarray:
        """Units that start before each position."""
        return self.rank(WORD_START, at) + self.rank(OTHER, at)

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Characters that start before each position."""
        return at - self.rank(INSIDE_CHARACTER, at)

    def unit_end(self, count: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """First byte of the unit after ``count`` ones, or ``high`` if there is
        none, by bisection between ``low`` and ``high``."""
        end = high
        while np.any(low < high):
            middle = (low + high) // 2
            more = self.units(np.minimum(middle + 1, end)) > count
            high = np.where(more & (low < high), middle, high)
            low = np.where(~more & (low < high), middle + 1, low)
        return low


def _cuts_of_block(data: np.ndarray, bounds: np.ndarray, draws: list[np.ndarray]) -> list[np.ndarray]:
    begin, end = bounds[:-1], bounds[1:]
    matrix = WaveletMatrix(byte_classes(data, begin))
    before = matrix.units(begin)
    units = matrix.units(end) - before
    first, second = (np.mod(d, units + 1) for d in draws)
    start = matrix.characters(begin)
    return [units] + [matrix.characters(matrix.unit_end(before + take, begin, end)) - start
                      for take in (np.minimum(first, second), np.maximum(first, second))]


def cut_texts(texts: pa.Array, draw_1: pa.Array, draw_2: pa.Array) -> pa.Array:
    """Units of every text and the characters before its first and second cut.
    Each cut falls after ``draw`` modulo ``units + 1`` units."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    draws = [d.to_numpy(zero_copy_only=False) for d in (draw_1, draw_2)]
    found, row = [], 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1)
        own = bounds[row:last + 1]
        found.append(_cuts_of_block(data[own[0]:own[-1]], own - own[0], [d[row:last] for d in draws]))
        row = last
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, dtype=np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["units", "first", "second"])


def _draw(digest: Column, number: int) -> Column:
    """The ``number``-th 8-digit group of a hex digest as an integer."""
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def infill_samples(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` as structs ``row``, each with its fill-in-middle sample.

    The draws of a document depend on ``seed`` and ``doc_id`` alone, so reruns
    agree. ``form`` is ``plain`` (the text as it is: when empty, when it holds
    one of the three marks, and for one text in ten), ``psm`` (prefix, suffix,
    middle) or ``spm`` (suffix, prefix, middle). ``units`` counts the units of
    the text; ``prefix_chars`` and ``middle_chars`` are null for plain texts.
    A null text counts as empty. Rows that share an id, or have none, share
    their draws, and each is cut by itself.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"),
                        *[_draw(digest, i).alias(f"draw_{i}") for i in range(1, 5)])
    cut = F.arrow_udf(cut_texts, CUTS)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("draw_3") % 100 >= 100 - PLAIN_PERCENT)
    cuts = drawn.withColumn("cut", cut("text", "draw_1", "draw_2")).select(
        "row", "text", "cut.*",
        F.when(plain, "plain").when(F.col("draw_4") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm").alias("form"))
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), F.col("first").cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", F.col("first").cast("int") + 1,
                                                 (F.col("second") - F.col("first")).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", F.col("second").cast("int") + 1, F.char_length("text")))
    is_cut = F.col("form") != "plain"
    return cuts.select(
        "row", "units", "form", F.when(is_cut, F.col("first")).alias("prefix_chars"),
        F.when(is_cut, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("sample"))


def restored(sample: Column | str, form: Column | str) -> Column:
    """The text behind a sample. Only plain texts hold marks of their own."""
    sample, form = (F.col(c) if isinstance(c, str) else c for c in (sample, form))
    part = F.split(sample, "|".join(re.escape(m) for m in (PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(sample))


def infill_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of the fill-in-middle sample of every stored document and of the
    text restored from it."""
    return infill_samples(read_documents(spark, source_dir)).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), F.col("units").alias("n"), "form", "prefix_chars",
        "middle_chars", F.sha2("sample", 256).alias("output_sha256"),
        F.sha2(restored("sample", "form"), 256).alias("restored_sha256"))
