"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalwise.llm.storage import materialize


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from every node that has an edge.

    ``edges``: ``a``, ``b`` (longs, undirected, pairs may repeat). Returns
    ``node``, ``label``; no rows for an empty edge table.

    Every round passes the smallest neighbouring label to a node and to the
    node's present root, then follows root pointers one step, so chains
    shorten geometrically. Labels only ever fall; the loop ends when their
    sum stands still, however many rounds that takes.
    """
    pairs = edges.where("a <> b").select("a", "b")
    pairs = materialize(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    labels = materialize(
        pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        .select("node", F.least("node", "low").alias("label")), "labels")
    before, now = None, _label_sum(labels)
    while now != before:
        near = (pairs.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        seen = labels.join(near, "node")
        offers = seen.select("node", F.least("label", "near").alias("label")).union(
            seen.select("label", "near"))
        hooked = materialize(offers.groupBy("node").agg(F.min("label").alias("label")), "labels")
        roots = hooked.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = materialize(hooked.join(roots, "label").select("node", F.col("root").alias("label")),
                             "labels")
        before, now = now, _label_sum(labels)
    return labels
