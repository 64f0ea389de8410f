"""Incremental merges equal full rebuilds; graph results equal exact ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from pedalwise.operators.graph import connected_components, weighted_pagerank


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pagerank_matches_linear_solve(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "a", 1), ("c", "d", 1),
             ("b", "a", 1), ("a", "b", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.pagerank for r in weighted_pagerank(df).collect()}
    ids = sorted(got)
    ix = {k: i for i, k in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    p = np.zeros((n, n))
    for i in range(n):
        p[:, i] = w[i] / w[i].sum() if w[i].sum() > 0 else 1.0 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    want /= want.sum()
    for k in ids:
        assert abs(got[k] - want[ix[k]]) <= 1e-6 * want[ix[k]]


def test_components_smallest_id_and_size(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "node string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("f", "f")],
                                  "a string, b string")
    got = {r.node: (r.component_id, r.component_size)
           for r in connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2),
                   "f": ("f", 1), "g": ("g", 1)}
