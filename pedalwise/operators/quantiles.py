"""Exact percentiles of large groups without gathering a group in one task.

Spark's ``percentile`` merges every distinct value of a group in one task.
That is fine when the values have a small domain (whole seconds of a trip),
but not for continuous values of a group holding a large share of the rows.
``exact_percentiles`` instead:

1. counts rows per (group, value), so repeated values collapse map-side;
2. range-partitions those counts by (group, value): a large group is spread
   over many partitions, each holding a contiguous run of its values;
3. computes running counts inside each partition (pandas on Arrow batches)
   and the per-partition totals, a table of at most partitions x groups;
4. turns the totals into offsets with a window over that small table, so
   every value knows its global rank range;
5. keeps only the values whose rank range holds a target rank and
   interpolates between the two neighbours of position ``(n - 1) * q``.

The result equals ``percentile`` (linear interpolation between the closest
ranks) for every group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.operators.joins import bounded_broadcast
from pedalwise.sources.tables import store_step


def _same_as_previous(col: pd.Series) -> pd.Series:
    prev = col.shift()
    return (col == prev) | (col.isna() & prev.isna())


def _local_running_counts(key_cols: Sequence[str]):
    """Running count of ``_n`` per group within one sorted partition.

    Rows arrive sorted by (group, value), so each group is one contiguous
    run; only a run crossing a batch boundary needs the carried total.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        carry_key, carry_total = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            if key_cols:
                same = pd.Series(True, index=pdf.index)
                for c in key_cols:
                    same &= _same_as_previous(pdf[c])
                same.iloc[0] = False
                run_id = (~same).cumsum()
            else:
                run_id = pd.Series(0, index=pdf.index)
            cum = pdf.groupby(run_id, sort=False)["_n"].cumsum().astype("int64")
            first = [None if pd.isna(v) else v for v in pdf.loc[0, list(key_cols)]]
            if carry_key is not None and first == carry_key:
                cum = cum + (run_id == run_id.iloc[0]).astype("int64") * carry_total
            last = [None if pd.isna(v) else v for v in pdf.loc[len(pdf) - 1, list(key_cols)]]
            carry_key, carry_total = last, int(cum.iloc[-1])
            yield pdf.assign(_pid=pid, _local_cum=cum)
    return run


# Largest number of distinct values per group that one task merges with
# ``percentile``; larger groups take the distributed path.
MAX_VALUES_PER_TASK = 1_000_000


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      quantiles: Sequence[float],
                      max_values_per_task: int = MAX_VALUES_PER_TASK) -> DataFrame:
    """Exact interpolated percentiles of ``value_col`` per group.

    Returns the group columns, ``n`` (non-NULL values) and one column
    ``q<i>`` per requested quantile, in order. The distinct values of the
    largest group are counted first: up to ``max_values_per_task`` a group's
    weighted values are merged by ``percentile`` in one task, beyond it the
    range-partitioned path runs.
    """
    g = list(group_cols)
    per_value = store_step(df.filter(F.col(value_col).isNotNull())
                           .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_n")), "value-counts")
    largest = per_value.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_values_per_task:
        q = F.percentile(value_col, list(quantiles), F.col("_n"))
        out = per_value.groupBy(*g).agg(F.sum("_n").cast("long").alias("n"), q.alias("_q"))
        return out.select(*g, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(quantiles))])
    return _distributed_percentiles(per_value, g, value_col, quantiles)


def _distributed_percentiles(per_value: DataFrame, g: list[str], value_col: str,
                             quantiles: Sequence[float]) -> DataFrame:
    """The range-partitioned path over per-value counts ``_n``."""
    spark = per_value.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = per_value.repartitionByRange(parts, *g, value_col).sortWithinPartitions(*g, value_col)
    schema = T.StructType(list(ordered.schema.fields) + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_local_cum", T.LongType())])
    local = store_step(ordered.mapInPandas(_local_running_counts(g), schema), "running-counts")

    totals = local.groupBy("_pid", *g).agg(F.max("_local_cum").alias("_part_total"))
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *g, F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset"))
    sizes = totals.groupBy(*g).agg(F.sum("_part_total").cast("long").alias("n"))

    # Target ranks (1-based) of the two neighbours of each position.
    targets = sizes.select(*g, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("qi"), (F.col("n") - 1) * F.lit(float(q)) + 1).alias("t")
        for i, q in enumerate(quantiles)
    ]).cast(T.ArrayType(T.StructType([
        T.StructField("qi", T.IntegerType()), T.StructField("pos", T.DoubleType())])))).alias("t"))
    targets = targets.select(*g, "n", "t.qi", "t.pos",
                             F.floor("t.pos").cast("long").alias("r_lo"),
                             F.ceil("t.pos").cast("long").alias("r_hi"))

    # The small tables get their own column names: they derive from the
    # same frame as the rows they are joined back to.
    off = bounded_broadcast(offsets.select(
        F.col("_pid").alias("_o_pid"), *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(g)],
        "_offset"))
    join_on = F.col("_pid") == F.col("_o_pid")
    for i, c in enumerate(g):
        join_on = join_on & F.col(c).eqNullSafe(F.col(f"_o_{i}"))
    ranked = local.join(off, join_on).select(
        *g, F.col(value_col).alias("_v"),
        (F.col("_offset") + F.col("_local_cum") - F.col("_n")).alias("_from"),
        (F.col("_offset") + F.col("_local_cum")).alias("_to"))

    tgt = bounded_broadcast(targets.select(
        *[F.col(c).alias(f"_t_{i}") for i, c in enumerate(g)], "n", "qi", "pos", "r_lo", "r_hi"))
    covers_lo = (F.col("r_lo") > F.col("_from")) & (F.col("r_lo") <= F.col("_to"))
    covers_hi = (F.col("r_hi") > F.col("_from")) & (F.col("r_hi") <= F.col("_to"))
    cond = covers_lo | covers_hi
    for i, c in enumerate(g):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_t_{i}"))
    hits = ranked.join(tgt, cond).select(
        *g, "n", "qi", "pos",
        F.when(covers_lo, F.col("_v")).alias("_lo_v"), F.when(covers_hi, F.col("_v")).alias("_hi_v"))
    per_q = hits.groupBy(*g, "n", "qi", "pos").agg(
        F.max("_lo_v").alias("lo_v"), F.max("_hi_v").alias("hi_v"))
    value = F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) * (F.col("pos") - F.floor("pos"))
    wide = per_q.groupBy(*g, "n").agg(*[
        F.max(F.when(F.col("qi") == i, value)).alias(f"q{i}") for i in range(len(quantiles))])
    return wide
