"""The station network: importance of stations and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.operators.graph import connected_components, weighted_pagerank
from pedalwise.plans.marts import staged_inputs


def station_pagerank(trips: DataFrame) -> DataFrame:
    """Weighted PageRank of stations; edge weight = trips from a to b."""
    t = trips.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    edges = t.groupBy(F.col("start_station_id").alias("src"),
                      F.col("end_station_id").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    pr = weighted_pagerank(edges)
    return pr.select(F.col("node").alias("station_id"), "pagerank")


def station_components(trips: DataFrame) -> DataFrame:
    """Groups of stations connected by trips in either direction."""
    ends = trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("node"))
    nodes = ends.filter(F.col("node").isNotNull()).distinct()
    t = trips.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    edges = t.select(F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b"))
    cc = connected_components(nodes, edges)
    return cc.select(F.col("node").alias("station_id"), "component_id",
                     F.col("component_size").cast("long"))


def station_pagerank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station importance in the trip network."""
    return station_pagerank(staged_inputs(spark, source_dir)[0])


def station_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of stations."""
    return station_components(staged_inputs(spark, source_dir)[0])
