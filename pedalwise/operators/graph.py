"""Iterative graph algorithms on DataFrames: PageRank and components.

Both iterate joins of an edge table with a per-node table. Edges are
aggregated first (one row per node pair, whatever the number of trips), the
per-node table is broadcast after its size is checked, and every iteration
cuts the lineage with a reliable ``checkpoint`` in the shared checkpoint
folder so a lost executor recomputes at most one step. Only convergence
numbers (one row per check) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalwise.sources.tables import ensure_checkpoint_dir

DAMPING = 0.85
# Up to this many nodes, each an id and a number, go to every executor.
MAX_BROADCAST_NODES = 1_000_000


def _step_done(df: DataFrame) -> DataFrame:
    """Materialise one iteration and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-7,
                      steps_per_check: int = 5, max_checks: int = 200) -> DataFrame:
    """PageRank of a weighted directed graph.

    ``edges``: ``src``, ``dst``, ``weight`` (pairs may repeat; self loops
    count). Nodes are all ``src`` and ``dst`` values. The mass of nodes
    without outgoing weight is spread evenly over all nodes, like the
    teleport term; with both spread evenly the ranks are the normalised
    solution of ``x = (1 - d) / N + d * P x`` without the dangling term, so
    each step is one join and one aggregation with no driver round trip.
    Several steps run between checkpoints; after two plain blocks the
    iterate jumps ahead by the estimated geometric tail of its changes.
    Iteration stops when the largest relative change over a block is below
    ``tol``; a run that does not get there within ``max_checks`` blocks
    raises instead of returning ranks that are not final. Returns ``node``, ``pagerank`` summing to 1.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_w = e.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_w"))
    nodes = _step_done((e.select(F.col("src").alias("node"))
                        .union(e.select(F.col("dst").alias("node"))).distinct()))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("pagerank"))
    # Transition weights (each edge's share of its source's outgoing
    # weight) and the node list, both hash-partitioned by target node once:
    # a step then joins the broadcast ranks map-side and sums per target
    # node without another shuffle.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trans = _step_done(e.join(out_w.withColumnRenamed("node", "src"), "src")
                       .select("src", F.col("dst").alias("node"),
                               (F.col("w") / F.col("out_w")).alias("share"))
                       .repartition(parts, "node"))
    nodes = _step_done(nodes.repartition(parts, "node"))
    broadcast_ok = n <= MAX_BROADCAST_NODES
    base = F.lit((1.0 - damping) / n)

    def step(x: DataFrame) -> DataFrame:
        r = F.broadcast(x) if broadcast_ok else x
        inflow = (trans.join(r.select(F.col("node").alias("src"), "x"), "src")
                  .groupBy("node")
                  .agg(F.sum(F.col("share") * F.col("x")).alias("inflow")))
        return nodes.join(inflow, "node", "left").select(
            "node", (base + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("x"))

    x = _step_done(nodes.select("node", F.lit(1.0 / n).alias("x")))
    last_change, jumped = None, False
    for _ in range(max_checks):
        start = x
        for _ in range(steps_per_check):
            x = step(x)
        x = _step_done(x)
        pair = x.join(start.withColumnRenamed("x", "old"), "node")
        stats = pair.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x")).alias("rel"),
                         F.max(F.abs(F.col("x") - F.col("old"))).alias("abs")).first()
        # |T^m(y) - y| bounds the distance of y to the fixed point, whether y
        # was reached by iterating or by the jump below.
        if stats["rel"] is not None and stats["rel"] < tol:
            break
        # Geometric-tail jump: with two plain blocks the ratio of their
        # changes estimates the decay rate, and the iterate moves ahead by
        # the remaining geometric sum of changes.
        if last_change and not jumped and stats["abs"]:
            rho = stats["abs"] / last_change
            if 0.0 < rho < 0.95:
                ahead = F.col("x") + (F.col("x") - F.col("old")) * F.lit(rho / (1.0 - rho))
                x = _step_done(pair.select("node", F.greatest(ahead, base).alias("x")))
                jumped, last_change = True, None
                continue
        jumped, last_change = False, stats["abs"]
    else:
        raise RuntimeError(f"ranks still change after {max_checks} blocks of steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("pagerank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of an undirected graph by minimum-label propagation.

    ``nodes``: ``node``; ``edges``: ``a``, ``b``. Each node starts with its
    own id as label and repeatedly takes the smallest label among itself and
    its neighbours; the loop ends when no label changes, after at most
    the graph's diameter steps. Returns ``node``, ``component_id`` (smallest id of the
    component), ``component_size``.
    """
    und = (edges.filter(F.col("a") != F.col("b"))
           .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct())
    und = _step_done(und.select("u", "v").union(und.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v"))))
    labels = _step_done(nodes.select("node", F.col("node").alias("label")).distinct())
    n = labels.count()
    moved = n
    while moved:
        lab = F.broadcast(labels) if n <= MAX_BROADCAST_NODES else labels
        from_nbrs = (und.join(lab.select(F.col("node").alias("v"), F.col("label").alias("nl")), "v")
                     .groupBy(F.col("u").alias("node")).agg(F.min("nl").alias("nbr_label")))
        new = labels.join(from_nbrs, "node", "left").select(
            "node", F.least("label", F.coalesce("nbr_label", "label")).alias("label"),
            (F.coalesce(F.col("nbr_label"), F.col("label")) < F.col("label")).alias("changed"))
        new = _step_done(new)
        moved = new.filter("changed").count()
        labels = new.select("node", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component_id"), "component_size")
