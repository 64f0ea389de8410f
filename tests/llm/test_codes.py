"""Vector codes against plain Lloyd rounds over all pairs."""

from __future__ import annotations

import numpy as np

from pedalwise.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label string, code string, error int"


def by_brute_force(vectors, order):
    parts = np.split(vectors, codes.PARTS, axis=1)
    books = [p[order[:codes.ENTRIES]].copy() for p in parts]

    def nearest(part, book):
        squared = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
        return squared.argmin(axis=1), squared.min(axis=1)

    for _ in range(codes.ROUNDS):
        for part, book in zip(parts, books):
            code, _ = nearest(part, book)
            for k in np.unique(code):
                book[k] = part[code == k].sum(axis=0) // (code == k).sum()
    found = [nearest(part, book) for part, book in zip(parts, books)]
    return books, np.stack([c for c, _ in found], axis=1), sum(e for _, e in found)


def test_codes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(codes, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 16))
    vectors = (centres[rng.integers(0, 9, 400)] + rng.normal(size=(400, 16)) * 0.05).astype(np.float32)
    vectors[50:120] = vectors[3]  # a large group of copies
    vectors[300:310, 12:] = 0  # stored without their last components
    rows = [(i * 2, v[:12].tolist() if 300 <= i < 310 else v.tolist(), None if i % 7 == 0 else str(i % 3), "c", 1)
            for i, v in enumerate(vectors)]
    odd = [(5, None, "x", "c", 1), (7, [float("nan")] * 16, "x", "c", 1), (9, [None] + [1.0] * 15, "x", "c", 1),
           (11, [float("-inf")] * 16, "x", "c", 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found, books = codes.compress(table.repartition(3))
    whole = np.floor(vectors.astype(np.float64) * codes.SCALE).astype(np.int64)
    expected_books, code, error = by_brute_force(whole, np.arange(len(rows)))
    assert all((a == b).all() for a, b in zip(books, expected_books))
    assert sorted((r.vec_id, r.label, r.code, r.error) for r in found.collect()) == [
        (row[0], row[2], c.tolist(), int(e)) for row, c, e in zip(rows, code, error)]


def test_few_repeated_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, "a", "c", 1), (1, [0.5] * 8, "a", "c", 1), (None, [-0.5] * 8, None, "c", 1)], SCHEMA)
    found, books = codes.compress(table)
    assert sorted(r.error for r in found.collect()) == [0, 0, 0]
    assert [len(b) for b in books] == [3] * codes.PARTS
    assert codes.compress(table.limit(0))[0].count() == 0


def test_trees_cover_their_points():
    points = np.random.default_rng(5).integers(-50, 50, (300, 3))
    tree = codes.CoverTree.load(codes.CoverTree.build(points).dump())
    assert (tree.points[tree.node_of] == points).all() and tree.counts.sum() == len(points)
    for node, (end, reach) in enumerate(zip(tree.ends, tree.reach)):
        far = np.sqrt(((tree.points[node:end] - tree.points[node]) ** 2).sum(axis=1)).max()
        assert abs(far - reach) < 1e-9
