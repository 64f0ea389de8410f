"""Byte-pair encoding and decoding of a corpus with a word-end vocabulary.

The vocabulary is a ``tokenizers`` JSON file whose words are lower-cased
letter runs, single digits, runs of other signs and English contractions,
spelled in byte characters with a mark on the last one. A word is merged on a
contiguous array of part boundaries and neighbouring ranks: the scan for the
smallest rank touches a few adjacent numbers, which beats a heap for the short
words that make up text. Words of many parts switch to a heap, because
repeated scans would take quadratic time there.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm.storage import read_documents

VOCABULARY_FILE = "word_bpe_49k.json"
# Unicode white space, spelled out because libraries disagree on U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
WORDS = regex.compile(rf"\p{{L}}++|\p{{N}}|'(?:[stmd]|re|ve|ll)|[^{SPACE}\p{{L}}\p{{N}}]++")
ASCII_WORDS = re.compile(r"[a-z]++|[0-9]|'(?:[stmd]|re|ve|ll)|[^\t-\r a-z0-9]++")
SCAN_LIMIT = 64
NO_MERGE = 1 << 40
# About 30 MB for each Python process.
CACHED_WORDS = 100_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    visible, otherwise the next free character from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordVocabulary(dict):
    """A vocabulary file with a bounded cache of encoded words: word ->
    (little-endian ids, decoded text)."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        mark = spec["model"]["end_of_word_suffix"]
        self.tokens = {i: t for t, i in ids.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.merged = [whole for _, _, whole in merges]
        characters = byte_characters()
        self.inner = [ids[c] for c in characters]
        self.last = [ids[c + mark] for c in characters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def __missing__(self, word: str) -> tuple[bytes, str]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word in self.special:
            self[word] = found = (self.special[word].to_bytes(4, "little"), word)
            return found
        data = word.encode("utf-8", "surrogatepass")
        parts = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        merge = self.merge_by_scan if len(parts) <= SCAN_LIMIT else self.merge_by_heap
        ids = merge(parts)
        self[word] = found = (struct.pack(f"<{len(ids)}I", *ids), " ".join([self.tokens[i] for i in ids]))
        return found

    def merge_by_scan(self, parts: list[int]) -> list[int]:
        """Merge the lowest-ranked neighbours until none can merge.
        ``ranks[i]`` belongs to the boundary between parts i and i + 1."""
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != NO_MERGE:
            i = ranks.index(low)
            parts[i] = whole = self.merged[low]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], whole), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((whole, parts[i + 1]), NO_MERGE)
        return parts

    def merge_by_heap(self, parts: list[int]) -> list[int]:
        """The same merges in n log n time, for words of very many parts."""
        n = len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(self.ranks.get(pair, NO_MERGE), i, *pair) for i, pair in enumerate(zip(parts, parts[1:]))]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            if rank == NO_MERGE:
                break
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n:
                    pair = parts[k], parts[after[k]]
                    heapq.heappush(heap, (self.ranks.get(pair, NO_MERGE), k, *pair))
        return [p for p in parts if p >= 0]

    def words(self, text: str) -> list[str]:
        """Words of a text in order; special tokens stand as themselves."""
        pieces = self.split_special.split(text) if any(t in text for t in self.special) else [text]
        found: list[str] = []
        for piece in pieces:
            if piece in self.special:
                found.append(piece)
            elif piece.isascii():
                found += ASCII_WORDS.findall(piece.lower())
            else:
                piece = unicodedata.normalize("NFC", piece)
                # Lower-casing is per character: a final capital sigma is no exception.
                found += WORDS.findall("σ".join([part.lower() for part in piece.split("Σ")]))
        return found

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """All ids of a text as little-endian unsigned 32-bit integers, and
        the text those ids decode to: their tokens joined by spaces."""
        found = [self[w] for w in self.words(text or "")]
        return b"".join([f[0] for f in found]), " ".join([f[1] for f in found])


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> WordVocabulary:
    """One vocabulary and word cache per Python worker."""
    return WordVocabulary(path)


def _digest_batches(path: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(path)
    for batch in batches:
        counts, id_digests, text_digests = [], [], []
        for text in batch.column("text"):
            ids, decoded = vocabulary.encode(text.as_py())
            counts.append(len(ids) // 4)
            id_digests.append(sha256(ids).hexdigest())
            text_digests.append(sha256(decoded.encode("utf-8", "surrogatepass")).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
             pa.array(text_digests, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _token_batches(path: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(path)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids, decoded = vocabulary.encode(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id.as_py()], pa.int64()),
                 pa.array([np.frombuffer(ids, dtype="<u4").astype(np.int32)], pa.list_(pa.int32())),
                 pa.array([decoded], pa.string())], ["doc_id", "ids", "decoded"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def tokenize(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` text of every row.

    A null text is an empty one and gives no ids. Repeated rows stay
    repeated. Other columns of ``docs`` are ignored. The vocabulary file must
    be readable at ``vocabulary_path`` on every executor.
    """
    return _texts(docs).mapInArrow(partial(_token_batches, vocabulary_path),
                                   "doc_id long, ids array<int>, decoded string")


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and the decoded text of
    every row, for comparing tokenized corpora without storing them."""
    return _texts(docs).mapInArrow(
        partial(_digest_batches, vocabulary_path),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def tokens_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token digests of every row of the ``documents`` table."""
    return token_digests(read_documents(spark, source_dir), default_vocabulary())
