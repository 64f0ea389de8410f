"""Enriched trips and the four demand marts.

The marts need trip-level data only as counts per start hour and rider
type, and weather only per start hour. So every mart except the rider
summary rolls up from one small table of ``(trip_hour, member_casual,
rides)`` built with a single map-side-combined aggregation of the trips;
weather and holidays are then joined to that table, never to the trips.
Results equal those computed from the row-level enriched trips because
``weather_hour`` and ``holiday_date`` are unique keys of their dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions import (
    daypart,
    exact_mean,
    exact_sum,
    is_weekend,
    precip_bucket,
    round_ratio_1dp,
    temp_bucket,
)
from pedalwise.operators.joins import attach_holidays, attach_weather, bounded_broadcast
from pedalwise.plans.staging import stage_holidays, stage_trips, stage_weather
from pedalwise.sources.tables import publish_run, read_growing_table, read_table, store_step

ENRICHED_COLUMNS = (
    "ride_id", "rideable_type", "member_casual", "started_at", "ended_at", "trip_duration_min",
    "trip_date", "trip_hour", "day_of_week", "is_weekend", "start_station_name",
    "start_station_id", "station_missing", "geo_bad", "temp_c", "precip_mm", "wind_kmh",
    "feels_like_c", "is_holiday", "holiday_name",
)


def enrich_trips(trips: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every staged trip with its start hour's weather and its date's holiday.

    Both dimensions are small and size-checked, so the joins are map-side
    broadcast joins: the trips are never shuffled. End stations and
    coordinates are not carried.
    """
    out = attach_holidays(attach_weather(trips, weather), holidays)
    return out.select(*ENRICHED_COLUMNS)


def hourly_trip_counts(trips: DataFrame) -> DataFrame:
    """Rides per ``(trip_hour, member_casual)``; the base of the marts.

    One aggregation with map-side partial counts. Its size is bounded by
    hours in the span times rider-type spellings, independent of trips.
    """
    return trips.groupBy("trip_hour", "member_casual").agg(F.count(F.lit(1)).alias("rides"))


def _with_hour_parts(counts: DataFrame) -> DataFrame:
    h = F.col("trip_hour")
    return counts.select(
        "*", h.cast("date").alias("trip_date"), F.hour(h).alias("hour_of_day"),
        is_weekend(h).alias("is_weekend"))


def hourly_pattern(counts: DataFrame) -> DataFrame:
    """Rides by hour of day, rider type and weekend, sorted."""
    c = _with_hour_parts(counts)
    return in_hour_order(c.groupBy("hour_of_day", "member_casual", "is_weekend").agg(
        F.sum("rides").cast("long").alias("rides")))


def in_hour_order(pattern: DataFrame) -> DataFrame:
    """The hourly mart sorted; stored files keep no order of their own."""
    return pattern.orderBy(*map(F.asc_nulls_last, ("hour_of_day", "member_casual", "is_weekend")))


def _active_hour_weather(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Each start hour with at least one trip (any rider type), once, with
    its reading (NULLs when the hour has none)."""
    hours = counts.select("trip_hour").distinct()
    w = bounded_broadcast(weather.select(
        F.col("weather_hour").alias("trip_hour"), "temp_c", "precip_mm", "wind_kmh",
        "feels_like_c"))
    return _with_hour_parts(hours.join(w, "trip_hour", "left"))


def daily_demand(counts: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Rides per date and rider type with the day's weather and buckets.

    Day weather averages each active hour once, so busy hours do not weigh
    more and rain in hours without trips is not counted. Sums are exact
    decimals, so a total exactly on a cut stays on it. A day without
    weather gets 'warm' and 'heavy' (NULL falls to the last bucket).
    """
    c = _with_hour_parts(counts)
    rides = c.groupBy("trip_date", "member_casual", "is_weekend").agg(
        F.sum("rides").cast("long").alias("rides"))
    hw = _active_hour_weather(counts, weather)
    # One row per date of the span: counted, then broadcast.
    day = bounded_broadcast(hw.groupBy("trip_date").agg(
        exact_mean("temp_c").alias("avg_temp_c"),
        exact_sum("precip_mm").alias("total_precip_mm"),
        exact_mean("wind_kmh").alias("avg_wind_kmh")))
    hol = bounded_broadcast(holidays.select(
        F.col("holiday_date").alias("trip_date"), F.lit(True).alias("_hol")))
    out = rides.join(day, "trip_date", "left").join(hol, "trip_date", "left")
    return out.select(
        "trip_date", "member_casual", "is_weekend", "rides", "avg_temp_c", "total_precip_mm",
        "avg_wind_kmh", F.coalesce(F.col("_hol"), F.lit(False)).alias("is_holiday"),
        temp_bucket("avg_temp_c").alias("temp_bucket"),
        precip_bucket("total_precip_mm").alias("precip_bucket"))


def daypart_demand(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides per date, rider type and daypart with that daypart's weather."""
    c = _with_hour_parts(counts).withColumn("daypart", daypart("hour_of_day"))
    rides = c.groupBy("trip_date", "member_casual", "is_weekend", "daypart").agg(
        F.sum("rides").cast("long").alias("rides"))
    hw = _active_hour_weather(counts, weather).withColumn("daypart", daypart("hour_of_day"))
    # Four rows per date of the span: counted, then broadcast.
    part = bounded_broadcast(hw.groupBy("trip_date", "daypart").agg(
        exact_mean("temp_c").alias("avg_temp_c"),
        exact_sum("precip_mm").alias("total_precip_mm"),
        exact_mean("feels_like_c").alias("avg_feels_like_c")))
    out = rides.join(part, ["trip_date", "daypart"], "left")
    return out.select(
        "trip_date", "member_casual", "is_weekend", "daypart", "rides", "avg_temp_c",
        "total_precip_mm", "avg_feels_like_c",
        temp_bucket("avg_temp_c").alias("temp_bucket"),
        precip_bucket("total_precip_mm").alias("precip_bucket"))


def duration_seconds() -> F.Column:
    """Whole seconds of a staged trip (durations are whole seconds / 60)."""
    return F.round(F.col("trip_duration_min") * F.lit(60.0)).cast("long")


def rider_summary(trips: DataFrame) -> DataFrame:
    """Per rider type: rides, mean and exact median minutes, weekend share.

    Trips are first counted per (rider type, whole seconds). Durations are
    whole seconds and at most about 25 hours, so each group holds at most
    ~90,000 distinct values whatever the data volume, and the exact median
    comes from ``percentile`` over those weighted values. All three figures
    are rounded half away from zero in integer arithmetic.
    """
    per_second = trips.groupBy("member_casual", duration_seconds().alias("secs")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_weekend").alias("wk"))
    g = per_second.groupBy("member_casual").agg(
        F.sum("n").cast("long").alias("total_rides"),
        F.sum(F.col("secs") * F.col("n")).cast("long").alias("_sum_secs"),
        F.sum("wk").cast("long").alias("_weekend"),
        F.percentile("secs", 0.5, F.col("n")).alias("_median_secs"))
    twice_median = F.round(F.col("_median_secs") * 2).cast("long")
    return g.select(
        "member_casual", "total_rides",
        round_ratio_1dp("_sum_secs", F.col("total_rides") * 60).alias("avg_duration_min"),
        round_ratio_1dp(twice_median, F.lit(120)).alias("median_duration_min"),
        round_ratio_1dp(F.col("_weekend") * 100, "total_rides").alias("pct_weekend_rides"))


# ----------------------------------------------------------------- jobs

def staged_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged trips, weather and holidays from the stored raw tables. Nothing
    is cached: a report reads only the trip columns it needs."""
    return (stage_trips(read_growing_table(spark, source_dir, "raw_trips")),
            stage_weather(read_table(spark, source_dir, "raw_weather")),
            stage_holidays(read_table(spark, source_dir, "raw_holidays")))


def enrich_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish enriched trips from the stored raw tables."""
    return publish_run(enrich_trips(*staged_inputs(spark, source_dir)), "enrich_trips")


def hourly_pattern_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the hourly mart from the stored raw tables."""
    trips, _, _ = staged_inputs(spark, source_dir)
    return in_hour_order(publish_run(hourly_pattern(hourly_trip_counts(trips)), "hourly_pattern"))


def stored_hourly_counts(trips: DataFrame) -> DataFrame:
    """``hourly_trip_counts``, computed once and stored: the demand marts and the
    weather reports read them both for the rides and for the hours that count."""
    return store_step(hourly_trip_counts(trips), "hourly-counts")


def daily_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the daily mart from the stored raw tables."""
    trips, weather, holidays = staged_inputs(spark, source_dir)
    return publish_run(daily_demand(stored_hourly_counts(trips), weather, holidays), "daily_demand")


def daypart_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the daypart mart from the stored raw tables."""
    trips, weather, _ = staged_inputs(spark, source_dir)
    return publish_run(daypart_demand(stored_hourly_counts(trips), weather), "daypart_demand")


def rider_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the rider summary mart from the stored raw tables."""
    trips, _, _ = staged_inputs(spark, source_dir)
    return publish_run(rider_summary(trips), "rider_summary")
