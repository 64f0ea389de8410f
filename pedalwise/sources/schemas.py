"""Declared schemas of the raw tables. Raw schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 trip columns of a trip CSV file, in file order.
TRIP_COLUMNS = (
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
)

RAW_TRIP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_COLUMNS])

# Raw trip rows as loaded from files: the trip columns plus load metadata.
LOADED_TRIP_SCHEMA = T.StructType(
    list(RAW_TRIP_SCHEMA.fields)
    + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)

# The four hourly readings of a weather load, in payload order.
WEATHER_READINGS = ("temperature_2m", "precipitation", "wind_speed_10m", "apparent_temperature")

RAW_WEATHER_SCHEMA = T.StructType(
    [T.StructField("weather_time", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in WEATHER_READINGS]
    + [T.StructField("_ingested_at", T.TimestampNTZType())]
)

RAW_HOLIDAY_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.StringType()),
    T.StructField("holiday_name", T.StringType()),
])

LANDING_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
