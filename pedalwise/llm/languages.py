"""Language identification with string kernels.

Texts are compared by the character n-grams of several lengths that occur in
both (presence, not counts), normalised by their numbers of n-grams. A bounded
set of landmark texts approximates that kernel (Nystroem), and one ridge
regression per language, each against the rest, is fitted on top. Batches of
texts are scored by two matrix products: with the landmarks' n-grams, then
with the regression weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pedalwise.llm.storage import read_documents, remainder_bucket, within_smallest_hashes

NGRAMS = (1, 2, 3, 4)
# N-grams are told apart by a hash of this many values.
NGRAM_SPACE = 1 << 14
TRAIN_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 25
RIDGE = 0.1
SCORED_AT_ONCE = 128
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Which characters of the basic plane are letters."""
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def ngram_presence(text: str | None) -> np.ndarray | None:
    """Which n-grams occur in a whole text, with lower-case letters and every
    other character read as a space; None for a text without letters."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[np.minimum(chars, 0xFFFF)] | (chars > 0xFFFF)
    if not letter.any() or (chars[letter].min() > 0xFFFF and not any(c.isalpha() for c in text)):
        return None
    chars = np.r_[np.uint32(0), np.where(letter, chars, 0), np.uint32(0)].astype(np.uint32)
    present = np.zeros(NGRAM_SPACE, dtype=bool)
    h = np.zeros(len(chars), dtype=np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        if len(h) < 2:
            break
        h = (h[:len(chars) - n + 1] * np.uint32(0x01000193)) ^ (chars[n - 1:] + np.uint32(1))
        if n in NGRAMS:
            mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            present[mixed >> np.uint32(18)] = True
    return present


@dataclass
class LanguageModel:
    """``landmarks``: n-gram space x landmarks, each column scaled to length
    1; ``weights``: landmarks + 1 (constant) x languages."""
    languages: list[str] = field(default_factory=list)
    landmarks: np.ndarray = field(default_factory=lambda: np.zeros((NGRAM_SPACE, 0), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1, 0), np.float32))

    def kernel(self, present: np.ndarray) -> np.ndarray:
        x = present.astype(np.float32)
        return (x @ self.landmarks) / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for begin in range(0, len(texts), SCORED_AT_ONCE):
            found = [(i, p) for i in range(begin, min(begin + SCORED_AT_ONCE, len(texts)))
                     if (p := ngram_presence(texts[i])) is not None]
            if not found or not self.languages:
                continue
            k = self.kernel(np.stack([p for _, p in found]))
            sides = k @ self.weights[:-1] + self.weights[-1]
            for (i, _), side in zip(found, sides):
                best = int(side.argmax())
                names[i], scores[i] = self.languages[best], float(np.clip((side[best] + 1) / 2, 0, 1))
        return names, scores


def fit(present: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit on n-gram presence rows and their languages."""
    names = sorted(set(languages))
    own = np.array(languages)
    marks = np.concatenate([np.flatnonzero(own == name)[:LANDMARKS_PER_LANGUAGE] for name in names])
    chosen = present[marks].astype(np.float32)
    model = LanguageModel(names, (chosen / np.sqrt(chosen.sum(axis=1, keepdims=True))).T.copy())
    # Nystroem features: kernel with the landmarks times the inverse root of
    # the landmarks' own kernel.
    values, vectors = np.linalg.eigh(model.kernel(chosen).astype(np.float64))
    root = (vectors / np.sqrt(np.maximum(values, 1e-6))) @ vectors.T
    features = np.c_[model.kernel(present) @ root, np.ones(len(own))]
    sides = np.where(own[:, None] == np.array(names), 1.0, -1.0)
    balance = (1 / np.array([np.count_nonzero(own == name) for name in own]))[:, None] * len(own) / len(names)
    ridge = RIDGE * np.diag(np.r_[np.ones(len(marks)), 1e-6])
    solved = np.linalg.solve(features.T @ (balance * features) + ridge, features.T @ (balance * sides))
    model.weights = np.r_[root @ solved[:-1], solved[-1:]].astype(np.float32)
    return model


def train(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` documents of every language outside
    the held-out fifth, picked by a hash of their id. Without any, every text
    is of unknown language."""
    known = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("lang").cast("string").alias("language"),
                        F.col("text").cast("string").alias("text")).where(
        F.col("language").isNotNull() & F.col("text").isNotNull() & (remainder_bucket("id") != 0))
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    sizes = known.groupBy("language").agg(F.count(F.lit(1)).alias("rows"))
    picked = (known.select("id", "language").join(F.broadcast(sizes), "language")
              .where(within_smallest_hashes("id", per_language, F.col("rows"))).withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= per_language).select("id", "language").distinct())

    def pack(text: str) -> bytes | None:
        present = ngram_presence(text)
        return None if present is None else np.packbits(present).tobytes()

    rows = (known.join(F.broadcast(picked), ["id", "language"])
            .select("id", "language", F.udf(pack, "binary")("text").alias("present"))
            .where("present is not null").groupBy("id", "language").agg(F.min("present").alias("present"))
            .orderBy("id").collect())
    if not rows:
        return LanguageModel()
    present = np.stack([np.unpackbits(np.frombuffer(r["present"], dtype=np.uint8)) for r in rows])
    return fit(present, [r["language"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row; only
    the text decides. Texts that are null or have no letter are ``und``, score 0."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", F.coalesce(remainder_bucket("doc_id") == 0, F.lit(False)).alias("held_out"),
                        "lang_pred", "score")


def languages_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every row of the ``documents`` table."""
    docs = read_documents(spark, source_dir)
    return identify_languages(docs, train(docs))
