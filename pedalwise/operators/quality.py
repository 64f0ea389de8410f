"""Declared data tests: not-null, unique and accepted values.

Each check returns a failure count (0 means pass). Violating rows can be
listed with the ``*_violations`` helpers, which is how a failure is
investigated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


@dataclass(frozen=True)
class Check:
    """One declared test of one column of one dataset."""

    dataset: str
    column: str
    kind: str  # 'not_null', 'unique' or 'accepted_values'
    values: tuple[str, ...] = ()


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.filter(F.col(col).isNull())


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).count()
            .filter(F.col("count") > 1))


def accepted_values_violations(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the accepted list, with their counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).count())


def _dataset_checks(df: DataFrame, name: str, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of all checks on one dataset.

    Not-null and accepted-values checks share a single aggregation pass;
    each unique check adds one aggregation on its column, with map-side
    partial counting so a hot value does not overload a task.
    """
    parts = []
    single = [c for c in checks if c.kind != "unique"]
    if single:
        aggs = []
        for i, c in enumerate(single):
            col = F.col(c.column)
            if c.kind == "not_null":
                aggs.append(F.count_if(col.isNull()).alias(f"c{i}"))
            elif c.kind == "accepted_values":
                outside = F.when(col.isNotNull() & ~col.isin(list(c.values)), col)
                aggs.append(F.count_distinct(outside).alias(f"c{i}"))
            else:
                raise ValueError(f"unknown check kind {c.kind!r}")
        wide = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"),
                     F.col(f"c{i}").cast("long").alias("failures"))
            for i, c in enumerate(single)
        ])).alias("r")
        parts.append(wide.select(stacked).select("r.*"))
    for c in checks:
        if c.kind == "unique":
            n = unique_violations(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(n.select(
                F.lit(c.column).alias("column_name"), F.lit("unique").alias("check_name"),
                F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(name).alias("dataset"), "column_name", "check_name", "failures")


def run_checks(datasets: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: dataset, column_name, check_name, failures, passed."""
    parts = []
    for name in dict.fromkeys(c.dataset for c in checks):
        parts.append(_dataset_checks(datasets[name], name, [c for c in checks if c.dataset == name]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("passed", F.col("failures") == 0)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields])
