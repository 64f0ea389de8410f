"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``.

    NULL keys form one group. Written as rank-then-filter so that Spark
    plans a partial top-1 on the map side before the shuffle (a
    ``WindowGroupLimit``): a hot key - even one holding a third of all rows -
    reaches the exchange as at most one row per input partition, and no task
    ever sorts the whole group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep_rank", F.row_number().over(w)).filter(
        F.col("_keep_rank") == 1).drop("_keep_rank")


def ascending_nulls_last(cols: Sequence[str | Column]) -> list[Column]:
    """Ascending sort keys with NULL after every value."""
    return [F.asc_nulls_last(c) if isinstance(c, str) else c.asc_nulls_last() for c in cols]
