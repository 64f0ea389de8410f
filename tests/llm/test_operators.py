"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, addresses and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pedalwise.llm import (
    bpe,
    languages,
    mixing,
    sharding,
    simhash,
    suffixes,
    syncmers,
    topk,
    toxicity,
    urls,
)
from pedalwise.llm.components import connected_components
from pedalwise.sources.tables import new_work_dir

# Extra columns carry names that the operators also use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp long, row string, size long"
PASSAGE = "The committee met on Tuesday to discuss the budget, the new bridge, and the opening hours of the town library. "


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1, "x", 2) for i, t, s in rows], SCHEMA)


def sample(seed=5, n=60):
    """Random texts with copies, near copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rnd.randint(1, 120))) for _ in range(n)]
    texts += [texts[0], texts[1] + " end", PASSAGE + texts[2], texts[3] + PASSAGE, PASSAGE * 3, "", None, " \t ", "é" * 300]
    rows = [(i * 3, t, rnd.choice(["b", "a", None])) for i, t in enumerate(texts)]
    return rows + [rows[4], (rows[5][0], "another text under a known id", "a"), (None, texts[6], "c")]


def empty(spark):
    return documents(spark, []).limit(0)


def test_fingerprint_of_shingles_follows_its_definition():
    text = "One two  THREE\tfour two three four"
    words = ["one", "two", "three", "four", "two", "three", "four"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    assert simhash.simhash(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.simhash("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" ") == 0


def test_masks_cover_every_pair_within_the_radius():
    masks = [m % (1 << 64) for m in simhash.covering_masks(2)]
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in range(64))


@pytest.mark.parametrize("limit", [0, 40])
def test_links_join_what_brute_force_joins(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
    rnd = random.Random(1)
    prints = {0, 1 << 63}
    for _ in range(20):
        value = rnd.getrandbits(64)
        for _ in range(rnd.randint(1, 6)):
            prints.add(value)
            value ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    label = {p: p for p in signed.values()}
    for _ in prints:
        for a, x in signed.items():
            for b, y in signed.items():
                if (a ^ b).bit_count() <= 2:
                    label[x] = label[y] = min(label[x], label[y])
    table = spark.createDataFrame([(p,) for p in signed.values()], "fp long")
    found = {r.node: r.label for r in connected_components(simhash.fingerprint_links(table)).collect()}
    assert {p: found.get(p, p) for p in label} == label


def test_near_duplicates_keep_one_row_of_each_group(spark):
    rows = sample()
    docs = documents(spark, rows)
    groups = simhash.near_duplicate_groups(docs).collect()
    assert len(groups) == docs.count()
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    label = {p: p for p in (simhash.simhash(t) for _, t, _ in rows)}
    for _ in label:
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
    first = {}
    for doc_id, text, _ in rows:
        rank = doc_id is None, doc_id or 0, text or ""
        group = label[simhash.simhash(text)]
        first[group] = min(first.get(group, rank), rank)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(first.values())
    assert simhash.near_duplicate_groups(empty(spark)).count() == simhash.keep_first_of_group(empty(spark)).count() == 0


def test_texts_under_one_id_stay_unless_they_are_near_duplicates(spark):
    one, other = "a walk along the quiet river bank", "prices of wheat and barley rose again"
    docs = documents(spark, [(3, one, "a"), (5, one, "a"), (5, other, "a"), (None, other, "a"), (None, "third text", "a")])
    kept = [(r.doc_id, r.text) for r in simhash.keep_first_of_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (5, other), (None, "third text")], key=str)


def removed_by_brute_force(rows, length):
    seen, out = {}, {}
    for doc, text in sorted({(-1 if i is None else i, t or "") for i, t, _ in rows}):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen[data[i:i + length]] = True
        out[doc] = sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest(), sum(gone)
    return out


@pytest.mark.parametrize("crowded", [1, 5000])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "VARIANT_LIMIT", crowded)
    rows = [r for r in sample() if r[1] != "another text under a known id"]
    rows += [(900 + i, f"{i} start {PASSAGE[i:]} middle {i} {PASSAGE}", "a") for i in range(8)]
    docs = documents(spark, rows)
    got = suffixes.repeat_report(docs).collect()
    want = removed_by_brute_force(rows, 100)
    assert len(got) == len(rows)
    for r in got:
        assert (r.kept_sha256, r.n_removed) == want[-1 if r.doc_id is None else r.doc_id]
    assert suffixes.drop_repeats(docs).columns == docs.columns
    assert suffixes.repeat_report(empty(spark)).count() == 0


def test_texts_under_one_id_with_similar_hashes_stay_apart(spark):
    texts = [f"{i} {PASSAGE}" for i in (20340, 33983)]
    assert len({xxhash.xxh64_intdigest(t, 42) >> 33 for t in texts}) == 1
    got = suffixes.repeat_report(documents(spark, [(7, t, "a") for t in texts])).collect()
    assert sorted(r.n_removed for r in got) == [0, len(PASSAGE) + 1]


def test_targets_stop_at_the_cap_and_share_the_rest():
    assert mixing.share_out([100, 100, 100], [5, 2, 1], 450, 2) == [200, 500 / 3, 250 / 3]
    assert mixing.share_out([0, 10], [5, 2], 15, 2) == [0, 15]


def test_mix_comes_near_its_targets_and_repeats(spark):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(1, 40), rnd.choice(["a", "b", "c", "c", "c"])) for i in range(900)]
    docs = documents(spark, rows + sample()[-12:])
    first, again = (sorted(map(str, mixing.mix_report(docs).collect())) for _ in range(2))
    assert first == again and len(first) == docs.count()
    report = mixing.mix_report(docs)
    assert report.where("taken > 2 * size").isEmpty()
    for r in report.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("most")).collect():
        assert abs(r.taken - r.target) <= r.most
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == report.agg(F.sum("taken")).first()[0]
    assert mixing.mix_report(empty(spark)).count() == 0


def test_repeats_of_a_row_are_drawn_one_by_one(spark):
    docs = documents(spark, [(1, "five words in this text", "a")] * 1000 + [(2, "w " * 2000, "b")])
    taken = {(r.source_size, r.target): r.taken for r in mixing.mix_report(docs).groupBy("source_size", "target").agg(
        F.sum("taken").alias("taken")).collect()}
    assert all(abs(words - target) <= max(5, 2000 * (size == 2000)) for (size, target), words in taken.items())
    assert mixing.mix_report(docs).count() == 1001


def test_chances_differ_by_length_and_meet_the_target():
    words = {1: 500, 4: 2000, 9: 7000}
    chances = mixing.inclusion_chances(words, 3000)
    assert chances[1] < chances[4] < chances[9] < 1
    assert sum(words[d] * chances[d] for d in words) == pytest.approx(3000)


def test_byte_pairs_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY_FILE)
    if not os.path.exists(path):
        pytest.skip("no vocabulary file")
    library = tokenizers.Tokenizer.from_file(path)
    rows = sample() + [(1, "ΑΣ It's <|endoftext|>x 12³ \x1c\x85 ﬁ 🎉", "a"), (2, "thean" * 400, "a")]
    texts = {r.doc_id: r for r in bpe.tokenize(documents(spark, [r for r in rows if r[0] != 15]), path).collect()}
    for doc_id, text, _ in rows:
        if doc_id != 15:
            ids = library.encode(text or "", add_special_tokens=False).ids
            assert texts[doc_id].ids == ids
            assert texts[doc_id].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.token_digests(empty(spark), path).count() == 0


def test_anchors_do_not_depend_on_their_surroundings():
    text = sample()[7][1] * 3
    inside = {(int(a), int(h)) for a, h in zip(*syncmers.closed_syncmers(text))}
    moved = {(int(a) - 9, int(h)) for a, h in zip(*syncmers.closed_syncmers("some word" + text + "more"))}
    assert inside <= moved


def test_edited_texts_take_the_next_document(spark):
    rows = [r for r in sample() if r[0] not in (12, 15)]
    got = {r.doc_id: r for r in syncmers.fingerprint_report(documents(spark, rows)).collect()}
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        text, third = text or "", len(text or "") // 3
        edited = text[:len(text) - third] + (after or "")[:third]
        assert (got[doc_id].n_chars, got[doc_id].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
    assert syncmers.fingerprint_report(empty(spark)).count() == 0


def test_documents_of_one_id_follow_one_another(spark):
    rows = [(i if i % 3 else None, f"letter {i} " * (i % 7 + 3), "a") for i in range(200)]
    rows += [(7, f"note {i} " * 4, "a") for i in range(150)]
    order = sorted(rows, key=lambda r: (-(1 << 63) if r[0] is None else r[0],
                                        -xxhash.xxh64_intdigest(r[1], 42) + ((xxhash.xxh64_intdigest(r[1], 42) >> 63) << 64)),
                   reverse=True)
    expected = set()
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        edited = syncmers.edited(text, after)
        prints = [syncmers.fingerprint(t) for t in (text, edited, after)]
        expected.add((doc_id, len(text), sha256(edited.encode()).hexdigest(), prints[0].tobytes().hex(),
                      prints[1].tobytes().hex(), *(syncmers.likeness(prints[0], p) for p in prints[1:])))
    got = [tuple(r) for r in syncmers.fingerprint_report(documents(spark, rows)).collect()]
    assert set(got) == expected and len(got) == len(rows)


def test_likeness_counts_shared_anchors_in_order():
    parts = [" ".join(sha256(f"{part} {i}".encode()).hexdigest()[:7] for i in range(120)) for part in range(6)]
    text, turned = " ".join(parts), " ".join(parts[::-1])
    a, b = syncmers.fingerprint(text), syncmers.fingerprint(turned)
    shared = [(x["place"], y["place"]) for x, y in zip(a, b) if x["hash"] == y["hash"] != 0]
    assert len(shared) > 50
    run = {}  # longest chain that ends with each shared anchor
    for i, j in sorted(shared):
        run[i, j] = 1 + max((n for (_, before), n in run.items() if before < j), default=0)
    assert syncmers.likeness(a, b) == max(run.values()) / syncmers.BINS < 0.5
    assert syncmers.likeness(a, a) == 1 and syncmers.likeness(a, syncmers.fingerprint("")) == 0
    assert syncmers.likeness(a, syncmers.fingerprint(text + " and some more words")) > 0.9


@pytest.mark.parametrize("url, want", [
    ("https://WWW.Example.com/en/1?x#y", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
    ("http://m.example.com/en/1", ("m.example.com", "/en/1", "example.com/en/", "block")),
    ("http://notexample.com/en/1", ("notexample.com", "/en/1", "com/", "allow")),
    ("http://a.net/es/", ("a.net", "/es/", "net/es/", "block")),
    ("http://a.com", ("a.com", "", None, "allow")),
    ("http://casino.org/", ("casino.org", "/", None, "block")),
    ("http://a.org/cheap-pills", ("a.org", "/cheap-pills", None, "block")),
    ("http://a.org/cheap-cheap", ("a.org", "/cheap-cheap", None, "allow")),
    ("http://sussexxx.org/farmer", ("sussexxx.org", "/farmer", None, "allow")),
    (None, ("", "", None, "allow")), ("no address", ("", "", None, "allow"))])
def test_addresses(url, want):
    assert urls.judge(url) == want


def test_shards_fit_their_limit_even_for_one_key(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 7, id) as doc_id", "if(id = 1, 5000, 10) as n_bytes", "1 as cell")
    got = sharding.assign_shards(rows, "doc_id", "n_bytes", 1000)
    assert got.count() == 3000
    shards = [r.asDict() for r in got.groupBy("shard").agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n")).collect()]
    assert all(s["b"] <= 1000 or s["n"] == 1 for s in shards)
    names = sorted(s["shard"] for s in shards if s["b"] <= 1000)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(rows.limit(0), "doc_id", "n_bytes", 1000).count() == 0


def test_shards_leave_columns_of_their_name_alone(spark):
    docs = spark.createDataFrame([(1, "a", "mine", 7), (2, "b", "too", 8)], "doc_id long, text string, shard string, shard_bytes int")
    stored = sharding.write_shards(docs, f"{new_work_dir(spark, 'test-shards')}/out", 1)
    assert stored.columns == [*docs.columns, "shard_"]
    assert sorted(stored.select(*docs.columns).collect()) == docs.collect()
    assert stored.select("shard_").distinct().count() == 2


def test_scores_of_any_size_keep_their_order(spark):
    big = float(1 << 20)  # scores near 2 ** 60
    rows = [(100, [big]), (1, [big]), (2, [big - 1]), (3, [big]), (4, [-big])]
    got = topk.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 100, k=3)
    assert [r.vec_id for r in got.orderBy("rank").collect()] == [1, 3, 2]


def test_written_shards_hold_every_document(spark, small_dir):
    docs = documents(spark, sample())
    for limit in (1000, 1 << 20):
        path = f"{new_work_dir(spark, 'test-shards')}/out"
        stored = sharding.write_shards(docs, path, limit)
        assert sorted(map(str, stored.drop("shard").collect())) == sorted(map(str, docs.collect()))
        sums = stored.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("b"), F.count("*").alias("n")).collect()
        assert all((s.b or 0) <= limit or s.n == 1 for s in sums)
        folders = {f.split("/shard=")[1].split("/")[0] for f in stored.inputFiles()}
        assert folders == {s.shard or "__HIVE_DEFAULT_PARTITION__" for s in sums}
    assert sharding.write_shards(empty(spark), f"{new_work_dir(spark, 'test-shards')}/out").count() == 0
    report = sharding.shards_of_documents(spark, small_dir)
    assert report.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all("/shard=" in f for f in report.inputFiles())


def test_languages_of_held_out_rows(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = languages.languages_of_documents(spark, mid_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.where("lang is not null").count()
    model = languages.train(docs)
    assert model.predict([None, "", "12 %"])[0] == ["und"] * 3
    assert languages.identify_languages(empty(spark), languages.train(empty(spark))).count() == 0


def test_toxicity_of_held_out_rows_and_group_names(spark):
    rnd = random.Random(3)
    plain = ["".join(rnd.choice(["ra", "to", "mi", "les", "un", "po"]) for _ in range(4)) for _ in range(400)]
    insults = ["idiot", "moron"]
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 4 == 0
        words = rnd.choices(plain, k=15) + ([rnd.choice(insults)] if toxic else [])
        # Group names mostly occur in toxic rows, as in many labelled corpora.
        words += ["muslims"] if rnd.random() < (0.7 if toxic else 0.05) else []
        rows.append((i, " ".join(rnd.sample(words, len(words))), "a"))
        labels.append((i, int(toxic)))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = documents(spark, rows)
    model = toxicity.train(docs, labels)
    wrong = toxicity.score_documents(docs, model).join(labels, "doc_id").where("held_out and predicted <> toxic")
    assert wrong.isEmpty()
    same = [model.score(f"the {who} walk by the river") for who in ("people", "muslims", "women")]
    assert max(same) - min(same) < 0.05 and max(same) < 0.5
    kept = toxicity.drop_toxic(documents(spark, [(1, "you idiot", "a"), (2, None, "a"), (3, "green river", "a")]), model)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert toxicity.train(empty(spark), labels.limit(0)).score("idiot") < 0.5


def test_top_k_equals_brute_force(spark):
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(500, 8)).round(1)
    x[rnd.random(x.shape) < 0.4] = 0
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(501, None), (502, [None, 1.0]), (503, [float("nan")]), (None, [1.0])]
    got = topk.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0)
    table = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.collect()}
    whole = np.floor(1024 * x).astype(np.int64)
    for q in range(0, 500, 100):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(500) if i != q)[:10]
        assert [table[q, r + 1] for r in range(10)] == [(i, -s) for s, i in best]
    assert len(table) == 50


def test_toxicity_model_does_not_depend_on_row_order(spark):
    texts = ["you are vile scum", "scum you are vile vile", "a calm walk", "walk a calm calm", "vile people", "calm day"]
    docs = spark.createDataFrame([(i, texts[i % 6]) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int("vile" in texts[i % 6])) for i in range(60)], "doc_id long, toxic int")
    backwards = docs.orderBy(F.desc("doc_id")).repartition(7)
    assert toxicity.train(docs, labels) == toxicity.train(backwards, labels)
