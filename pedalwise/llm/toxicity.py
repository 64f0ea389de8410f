"""Toxicity classifier that scores neutral mentions of groups fairly.

A logistic regression over the presence of words and word beginnings (insults
are inflected) is fitted to labelled documents. For
every labelled document that names a group of people, a counterfactual copy
names another group (or just people) instead, and the fit pays for any change
of score between the two. A group's name therefore cannot become evidence of
toxicity by itself, which keeps false positives on neutral mentions low.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.storage import materialize, read_documents, remainder_bucket, within_smallest_hashes
from pedalwise.sources.tables import read_table

# Names of groups of people that can stand for one another in a sentence,
# each list beginning with its neutral word.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
     "immigrants", "refugees", "gays", "lesbians", "africans", "asians", "europeans", "mexicans"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "buddhist", "atheist",
     "immigrant", "refugee", "lesbian", "african", "asian", "european", "mexican"),
    ("young", "old", "black", "white", "gay", "straight", "transgender", "disabled", "deaf", "blind",
     "jewish", "foreign"),
)
TRAIN_ROWS = 12_000
TRAIN_FEATURES = 800
BEGINNINGS = (3, 5)
RIDGE = 0.3
SWAP_PENALTY = 25.0
WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Weight of each feature that counts, and the score of a text with none."""
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability-like score of a whole text; null counts as empty."""
        return _sigmoid(self.bias + math.fsum(
            self.weights[f] for f in features(word_set(text)) & self.weights.keys()))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def word_set(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


def features(words: set[str]) -> set[str]:
    """The words themselves and their beginnings, written like ``be-``."""
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def copy_key(words: set[str]) -> int:
    """Two joined min-hashes of the words: equal for nearly all near copies
    of a text and for hardly any others."""
    data = [w.encode() for w in words]
    return min((zlib.crc32(w) for w in data), default=0) << 31 | min(
        (zlib.crc32(w, 1) >> 1 for w in data), default=0)


def swapped(words: set[str], step: int) -> set[str]:
    """The words with every group name replaced by another of its list."""
    found = set(words)
    for terms in IDENTITY_TERMS:
        for i, term in enumerate(terms):
            if term in words:
                found.discard(term)
        found |= {terms[(i + step) % len(terms)] for i, term in enumerate(terms) if term in words}
    return found


def fit_weights(rows: list[tuple[set[str], int]], vocabulary: list[str], ridge: float = RIDGE,
                swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit by Newton steps on: log loss + ridge * |w|^2 / 2 + swap_penalty *
    the squared change of the linear score under identity swaps / 2."""
    index = {w: i for i, w in enumerate(vocabulary)}

    def matrix(sets: list[set[str]]) -> np.ndarray:
        x = np.zeros((len(sets), len(index) + 1), dtype=np.float32)
        x[:, -1] = 1
        for i, words in enumerate(sets):
            x[i, [index[f] for f in features(words) & index.keys()]] = 1
        return x

    x, y = matrix([words for words, _ in rows]), np.array([label for _, label in rows], dtype=np.float32)
    names = {t for terms in IDENTITY_TERMS for t in terms}
    mentions = [words for words, _ in rows if words & names]
    penalty = np.diag(np.r_[np.full(len(index), ridge), 1e-3])
    for step in (1, 2, 5):
        change = matrix(mentions) - matrix([swapped(words, step) for words in mentions])
        penalty += swap_penalty / 3 * (change.T @ change)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty @ w
        hessian = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x + penalty
        move = np.linalg.solve(hessian, gradient)
        w -= move * min(1.0, 4.0 / max(np.abs(move).max(), 1e-12))
        if np.abs(move).max() < 1e-5:
            break
    return ToxicityModel({v: float(w[i]) for v, i in index.items()}, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS,
          max_features: int = TRAIN_FEATURES) -> ToxicityModel:
    """Fit on labelled documents outside the held-out fifth.

    At most ``max_rows`` labelled ids are used, picked by a hash of the id, and
    as many of their texts; near copies among them count once. Documents that share an id with
    conflicting labels count as toxic. The ``max_features`` words and word
    beginnings that differ most between the classes, by the z-score of their
    log odds over those rows, become features, besides all group names.
    Without any labelled row every text scores 0.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("id"), "toxic").where(
        F.col("toxic").isNotNull() & (remainder_bucket("id") != 0))
    wanted = (known.where(within_smallest_hashes("id", max_rows, max(known.count(), 1)))
              .groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))

    def read(text: str | None) -> tuple[int, list[str]]:
        words = word_set(text)
        return copy_key(words), sorted(words)

    read_udf = F.udf(read, "copies long, words array<string>")
    rows = materialize(texts.join(F.broadcast(wanted), "id").select("toxic", read_udf("text").alias("r"))
                       .select("toxic", "r.*").groupBy("toxic", "copies").agg(F.min("words").alias("words")),
                       "labelled-words")
    size = rows.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if not size["all"]:
        return ToxicityModel({}, -30.0)
    toxic, clean = size["toxic"], size["all"] - size["toxic"]
    begun = [F.transform(F.filter("words", lambda w, n=n: F.length(w) > n),
                         lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("-"))) for n in BEGINNINGS]
    present = F.array_distinct(F.concat("words", *begun))
    counts = (rows.select("toxic", F.explode(present).alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    z = ((F.log(t / (toxic + 1 - t)) - F.log(c / (clean + 1 - c))) / F.sqrt(1 / t + 1 / c))
    chosen = counts.orderBy(F.abs(z).desc(), "feature").limit(max_features).select("feature").collect()
    vocabulary = sorted({r["feature"] for r in chosen} | {t for terms in IDENTITY_TERMS for t in terms})
    # Only words that bear on a feature travel to the fit.
    names = {v for v in vocabulary if not v.endswith("-")}
    begins = {v[:-1] for v in vocabulary if v.endswith("-")}
    used = F.udf(lambda words: [w for w in words if w in names or any(w[:n] in begins for n in BEGINNINGS)],
                 "array<string>")
    sample = rows.orderBy("copies", "toxic").limit(max_rows).select(
        "toxic", used("words").alias("words")).toLocalIterator()
    # In a fixed order, so that rounding and with it the model is the same in every run.
    return fit_weights([(set(words), toxic) for words, toxic in sorted((r["words"], r["toxic"]) for r in sample)],
                       vocabulary)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row; only
    the text decides. Null and empty texts get the score of no words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(model.score(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")
    return scored.select(
        "doc_id", F.coalesce(remainder_bucket("doc_id") == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs`` whose text scores below 0.5, columns unchanged."""
    score = F.udf(lambda text: float(model.score(text)), "double")
    return docs.where(score(F.col("text").cast("string")) < 0.5)


def toxicity_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table, learned from ``labels``."""
    docs = read_documents(spark, source_dir)
    return score_documents(docs, train(docs, read_table(spark, source_dir, "labels")))
