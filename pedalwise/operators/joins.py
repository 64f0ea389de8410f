"""Joins of trips with their bounded context dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped to every executor. Hourly weather for
# one location is under 9,000 rows a year and holidays a few dozen, so real
# inputs are far below this; anything larger is joined by shuffle instead.
MAX_BROADCAST_BYTES = 64 << 20


def bounded_broadcast(dim: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``dim`` marked for broadcast only after its size has been checked.

    The dimension is computed once and measured, as the length of its rows
    written as text. A small one is returned as a table of constants; nothing
    stays cached. Above ``max_bytes`` the dimension is returned unmarked and
    Spark plans a shuffle join, so a broadcast never grows with the data.
    """
    dim = dim.persist()
    try:
        size = dim.agg(F.sum(F.octet_length(F.to_csv(F.struct("*"))) + len(dim.columns))).first()[0] or 0
        if size > max_bytes:
            return dim
        return F.broadcast(dim.sparkSession.createDataFrame(dim.toArrow(), dim.schema))
    finally:
        dim.unpersist()


def attach_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the four readings of each trip's start hour.

    Exact match on ``trip_hour = weather_hour``; a missing hour gives NULLs,
    never the nearest or previous reading. Row count is preserved because
    ``weather_hour`` is unique in staged weather.
    """
    w = weather.select(
        F.col("weather_hour").alias("_w_hour"), "temp_c", "precip_mm", "wind_kmh", "feels_like_c")
    w = bounded_broadcast(w)
    return trips.join(w, trips["trip_hour"] == w["_w_hour"], "left").drop("_w_hour")


def attach_holidays(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``holiday_name`` and a never-NULL ``is_holiday`` by trip date."""
    h = holidays.select(
        F.col("holiday_date").alias("_h_date"), "holiday_name", F.lit(True).alias("_h_found"))
    h = bounded_broadcast(h)
    joined = trips.join(h, trips["trip_date"] == h["_h_date"], "left")
    return joined.withColumn("is_holiday", F.coalesce(F.col("_h_found"), F.lit(False))).drop(
        "_h_date", "_h_found")
