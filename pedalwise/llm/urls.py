"""URL filter: site rules first, a weighted vocabulary for the rest.

Rules allow or block a host with its subdomains below a path. Addresses that
no rule covers are searched for unwanted terms in one pass of an Aho-Corasick
automaton. A term counts where no letter adjoins it. One strict term, or
``SOFT_LIMIT`` different soft ones, block the address.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.sources.tables import read_table

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
STRICT_TERMS = ("porn", "porno", "xxx", "escort", "escorts", "viagra", "cialis", "warez", "jackpot", "casino",
                "casinos", "malware", "phishing", "hentai", "nude", "nudes")
SOFT_TERMS = ("adult", "bet", "betting", "bonus", "cheap", "click", "crack", "dating", "deal", "deals", "download",
              "farm", "free", "hack", "hot", "keygen", "loan", "loans", "pill", "pills", "poker", "prize", "replica",
              "seo", "sex", "sexy", "slots", "spam", "torrent", "win", "winner")
SOFT_LIMIT = 2
PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Judgement(NamedTuple):
    host: str
    path: str
    rule: str | None
    verdict: str


@cache
def automaton() -> ahocorasick.Automaton:
    """All terms; the weight of a strict one is the whole soft limit."""
    found = ahocorasick.Automaton()
    for terms, weight in ((SOFT_TERMS, 1), (STRICT_TERMS, SOFT_LIMIT)):
        for term in terms:
            found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def term_weight(url: str) -> int:
    """Summed weight of the different terms that stand free in an address."""
    text = url.lower()
    found = {}
    for end, (term, weight) in automaton().iter(text):
        start = end - len(term) + 1
        if not text[max(start - 1, 0):start].isalpha() and not text[end + 1:end + 2].isalpha():
            found[term] = weight
    return sum(found.values())


def matching_rule(host: str, path: str) -> str | None:
    """The longest rule that covers an address."""
    labels = host.split(".")
    hosts = {".".join(labels[i:]) for i in range(len(labels))}
    fits = [r for r in RULES if r[:(cut := r.index("/"))] in hosts and path.startswith(r[cut:])]
    return max(fits, key=len, default=None)


def judge(url: str | None) -> Judgement:
    """Host, path, rule and verdict of an address; null or one without
    ``://`` has empty parts, and is judged by its terms alone."""
    url = url or ""
    parts = PARTS.search(url)
    host, path = (parts[1].translate(LOWER), parts[2]) if parts else ("", "")
    rule = matching_rule(host, path)
    if rule:
        return Judgement(host, path, rule, RULES[rule])
    return Judgement(host, path, None, "block" if term_weight(url) >= SOFT_LIMIT else "allow")


def _judge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [judge(u.as_py()) for u in batch.column("url")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), *(pa.array([f[i] for f in found], pa.string()) for i in range(4))],
            ["page_id", *Judgement._fields])


def judge_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or
    block) of every row; other columns are not read."""
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        _judge_batches, "page_id long, host string, path string, rule string, verdict string")


def verdicts_of_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the address of every row of the ``pages`` table."""
    return judge_pages(read_table(spark, source_dir, "pages"))
