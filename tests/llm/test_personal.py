"""Personal data against regular expressions applied text by text. All names,
numbers and addresses are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from pedalwise.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Extra columns carry names that the operator also uses inside.
SCHEMA = "doc_id long, text string, formatted string, hits int, row string"


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_brute_force(text):
    spans = sorted((m.start(), place, m.end()) for place, (kind, pattern) in enumerate(PATTERNS.items())
                   for m in re.finditer(pattern, text or "") if holds(kind, m.group()))
    return ",".join(f"{personal.KINDS[place]}:{start}:{end}" for start, place, end in spans)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "f", 1, "r") for i, t in enumerate(texts)], SCHEMA)


def test_formatted_spans_equal_brute_force(spark):
    rnd = random.Random(8)
    pieces = ["a", "b.", "@", ".", "-", "_", " ", "+", "1", "25", "192.168.0.1", "4111 1111-1111 1111", "ann@mail.example.org",
              "+1 (555) 010-0199", "é", "🚲", "\n", "\x01", "\x02", "\x03", "(", "00000000", "x@y.z", "$1", "\\"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 25))) for _ in range(2500)]
    texts += [None, "", "1" * 200_000, "a@" + "b." * 50_000, "1 " * 50_000, "a.b" * 50_000, "+" * 50_000, "x@y.z " * 5_000]
    found = personal.find_personal_data(documents(spark, texts), {}).select(
        "row.doc_id", personal.listed("formatted").alias("spans"), F.size("learnt").alias("learnt"))
    for doc_id, spans, learnt in found.collect():
        if texts[doc_id] != "1" * 200_000:  # too long for Python's own integers
            assert spans == by_brute_force(texts[doc_id]), repr(texts[doc_id])[:200]
        assert learnt == 0
    assert personal.find_personal_data(documents(spark, ["x"]).limit(0), {}).count() == 0


@pytest.fixture(scope="module")
def letters():
    """Phone numbers mostly stand behind the same words, once without a country
    code; other numbers stand behind words that introduce anything."""
    texts = [f"Hello Ann, please call me at +1 555 010 {i:04d} or later" for i in range(40)]
    texts += ["Please call me at 555 010 7777 tonight", "CALL ME AT (555) 010-8888.", "the order number was 555 010 9999 today"]
    texts += [f"the order number was 20{i:02d} 1234 today" for i in range(10, 40)]
    return texts + [texts[0]] * 50 + [None, ""]


def test_contexts_of_seeds_reveal_other_values(spark, letters):
    docs = documents(spark, letters)
    contexts = personal.learn_contexts(docs)
    assert contexts == {"email": [], "ip": [], "card": [], "phone": ["me at "]}
    found = personal.find_personal_data(docs, contexts)
    learnt = {r.text: r.spans for r in found.where(F.size("learnt") > 0).select(
        "row.text", personal.masked("row.text", F.array_sort(F.concat("formatted", "learnt"))).alias("spans")).collect()}
    assert learnt == {letters[40]: "Please call me at <phone> tonight", letters[41]: "CALL ME AT <phone>."}
    assert personal.learn_contexts(docs.limit(0)) == {kind: [] for kind in personal.KINDS}


def test_a_context_cannot_confirm_itself(spark):
    seeds = [("call ", f"s{i}", "phone") for i in range(6)] + [("maybe ", f"m{i}", "phone") for i in range(6)]
    unknown = [("maybe ", f"u{i}", None) for i in range(6)] + [("dial ", f"d{i}", "phone") for i in range(50)]
    alone = personal.score_contexts(spark.createDataFrame(seeds + unknown, "context string, value string, kind string"))
    helped = personal.score_contexts(spark.createDataFrame(
        seeds + unknown + [("dial ", f"u{i}", None) for i in range(6)] * 2, "context string, value string, kind string"))
    before, after = ({r.context: r.credible for r in s.collect()} for s in (alone, helped))
    assert before["maybe "] == pytest.approx(6 / 13)
    assert after["maybe "] > 0.8 and before["call "] == after["call "] == pytest.approx(6 / 7)
