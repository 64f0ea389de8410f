"""The exact percentile operator equals Spark's percentile on both paths."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pedalwise.operators.quantiles import exact_percentiles

QS = [0.0, 0.1, 0.5, 0.9, 0.99, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), None if rng.random() < 0.05 else rng.random() * 10)
            for _ in range(3000)]
    rows += [("hot", 3.0)] * 500 + [("one", 7.0), ("two", 1.0), ("two", 2.0)]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("limit", [0, 10_000_000])
def test_matches_percentile(values, limit):
    got = {r.g: (r.n, [r[f"q{i}"] for i in range(len(QS))])
           for r in exact_percentiles(values, ["g"], "v", QS, limit).collect()}
    want = {r.g: (r.n, list(r.p)) for r in values.filter("v is not null").groupBy("g").agg(
        F.count("v").alias("n"), F.percentile("v", QS).alias("p")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], rel=1e-12, abs=1e-12)
    assert got["two"][1][2] == 1.5
