"""Fill-in-middle samples against a version that splits texts with a regular
expression. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np

from pedalwise.llm import infill

# Extra columns carry names that the operator also uses inside.
SCHEMA = "doc_id long, text string, units string, form string, row string, draw_1 int"


def by_brute_force(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_samples_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(infill, "BLOCK_BYTES", 700)  # several matrices to a batch
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("aZé \n€🚲1<P>S") for _ in range(rnd.randint(0, 90))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(7, "same id, other text"), (7, texts[7]), (None, "no id"), (400, None), (401, ""),
                                     (402, "word"), (403, "x" * 300_000), (404, "é" * 300_000), (405, "a b " * 80_000)]
    docs = spark.createDataFrame([(i, t, "u", "f", "r", 1) for i, t in rows], SCHEMA)
    found = infill.infill_samples(docs).select(
        "row.doc_id", "units", "form", "prefix_chars", "middle_chars", "sample", infill.restored("sample", "form"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(by_brute_force(i, t)) for i, t in rows)
    assert infill.infill_samples(docs).select("row.*").columns == docs.columns
    assert infill.infill_samples(docs.limit(0)).count() == 0


def test_ranks_count_every_class():
    classes = np.random.default_rng(1).integers(0, 4, 500).astype(np.uint8)
    matrix, at = infill.WaveletMatrix(classes), np.arange(501)
    for symbol in range(4):
        assert matrix.rank(symbol, at).tolist() == [int((classes[:i] == symbol).sum()) for i in at]
