"""Staged (silver) datasets: typed, deduplicated and cleaned raw data.

Trips: every raw value is typed (bad text becomes NULL), one copy per
``ride_id`` is kept - the earliest start, chosen *before* any cleaning rule,
so a ride whose earliest copy is invalid disappears even when a later copy
is valid - and then the cleaning rules drop invalid intervals, trips over 24
hour boundaries and false starts. Quality flags never remove rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.functions import (
    clean_label,
    clean_name,
    day_name,
    hour_boundaries_between,
    hour_start,
    is_weekend,
    parse_date,
    parse_decimal,
    parse_local_time,
    seconds_between,
)
from pedalwise.operators.dedupe import ascending_nulls_last, keep_first
from pedalwise.sources.schemas import TRIP_COLUMNS, WEATHER_READINGS
from pedalwise.sources.tables import (
    ROW_ID_COLUMNS,
    new_work_dir,
    publish_run,
    read_growing_table,
    read_table,
    read_table_with_row_ids,
)

# Service-area box for trip starts, closed on both ends (degrees).
SERVICE_LAT = (41.6, 42.1)
SERVICE_LNG = (-88.0, -87.4)
# A trip may cross at most this many clock-hour boundaries.
MAX_HOUR_BOUNDARIES = 24
# Trips shorter than this that end at their start station are false starts.
FALSE_START_SECONDS = 60

# Reasons a raw trip row does not become a staged trip, in rule order.
REJECTION_REASONS = (
    "duplicate", "start_invalid", "end_invalid", "not_after_start", "over_24h", "false_start")

TYPED_TRIP_COLUMNS = (
    "ride_id", "rideable_type", "member_casual", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng",
)

STAGED_TRIP_COLUMNS = TYPED_TRIP_COLUMNS + (
    "trip_duration_min", "station_missing", "geo_bad", "trip_date", "trip_hour",
    "day_of_week", "is_weekend",
)

STAGED_WEATHER_COLUMNS = ("weather_hour", "temp_c", "precip_mm", "wind_kmh", "feels_like_c")


# ---------------------------------------------------------------- trips

# Parsed start and end, computed once per raw row and carried with it.
PARSED_TIMES = ("_started", "_ended")


def with_parsed_times(raw: DataFrame) -> DataFrame:
    """Raw rows plus their parsed start and end times.

    Parsing happens once, before any shuffle; the copy choice and every
    cleaning rule then read the parsed columns instead of re-parsing text.
    """
    if all(c in raw.columns for c in PARSED_TIMES):
        return raw
    return raw.withColumns({"_started": parse_local_time("started_at"),
                            "_ended": parse_local_time("ended_at")})


def typed_trip_columns() -> list[Column]:
    """Typing of the 13 raw trip columns (rows carrying parsed times), in
    staged order."""
    return [
        F.col("ride_id"),
        F.col("rideable_type"),
        clean_label("member_casual").alias("member_casual"),
        F.col("_started").alias("started_at"),
        F.col("_ended").alias("ended_at"),
        clean_name("start_station_name").alias("start_station_name"),
        F.col("start_station_id"),
        clean_name("end_station_name").alias("end_station_name"),
        F.col("end_station_id"),
        parse_decimal("start_lat").alias("start_lat"),
        parse_decimal("start_lng").alias("start_lng"),
        parse_decimal("end_lat").alias("end_lat"),
        parse_decimal("end_lng").alias("end_lng"),
    ]


def type_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed trips; ``keep`` names extra raw columns carried unchanged."""
    return with_parsed_times(raw).select(*typed_trip_columns(), *keep)


def trip_order(extra: Sequence[str] = ()) -> list[Column]:
    """Which copy of a ride is kept: earliest parsed start (NULL last), then
    the raw columns ascending with NULL last, then ``extra`` tie-breakers."""
    return [F.col("_started").asc_nulls_last()] + ascending_nulls_last(
        list(TRIP_COLUMNS) + list(extra))


def dedupe_raw_trips(raw: DataFrame, extra_order: Sequence[str] = ()) -> DataFrame:
    """One raw row per ``ride_id`` (all NULL ids form one group), with its
    parsed times."""
    return keep_first(with_parsed_times(raw), ["ride_id"], trip_order(extra_order))


def dedupe_trips(raw: DataFrame) -> DataFrame:
    """Typed raw trips, one copy per ride id, before any cleaning rule."""
    return type_trips(dedupe_raw_trips(raw))


def rejection_reason() -> Column:
    """First cleaning rule a typed, kept trip fails; NULL when it passes.

    The false-start rule drops a trip under 60 s whose start and end station
    ids are equal and known. A known start id with a NULL end id makes the
    rule UNKNOWN, which also drops the trip (only TRUE keeps a row).
    """
    start, end = F.col("started_at"), F.col("ended_at")
    secs = seconds_between(start, end)
    a, b = F.col("start_station_id"), F.col("end_station_id")
    false_start = (secs < FALSE_START_SECONDS) & (a == b) & a.isNotNull()
    return (
        F.when(start.isNull(), "start_invalid")
        .when(end.isNull(), "end_invalid")
        .when(~(end > start), "not_after_start")
        .when(hour_boundaries_between(start, end) > MAX_HOUR_BOUNDARIES, "over_24h")
        .when(F.coalesce(false_start, F.lit(True)), "false_start")
    )


def with_trip_derivations(trips: DataFrame) -> DataFrame:
    """Duration, quality flags and calendar columns of cleaned trips."""
    start = F.col("started_at")
    lat, lng = F.col("start_lat"), F.col("start_lng")
    in_box = lat.between(*SERVICE_LAT) & lng.between(*SERVICE_LNG)
    return trips.select(
        *TYPED_TRIP_COLUMNS,
        (seconds_between(start, F.col("ended_at")) / F.lit(60.0)).alias("trip_duration_min"),
        F.col("start_station_name").isNull().alias("station_missing"),
        (~in_box).alias("geo_bad"),
        start.cast("date").alias("trip_date"),
        hour_start(start).alias("trip_hour"),
        day_name(start).alias("day_of_week"),
        is_weekend(start).alias("is_weekend"),
    )


def stage_trips(raw: DataFrame) -> DataFrame:
    """One row per surviving ride: typed, deduplicated, cleaned and flagged."""
    kept = dedupe_trips(raw)
    return with_trip_derivations(kept.filter(rejection_reason().isNull()))


def within_period(trips: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Staged trips whose start lies in the half-open period [start, end).

    Applied after deduplication, so a ride whose earliest copy lies outside
    the period is absent even if a later copy lies inside.
    """
    ts = F.col("started_at")
    if start is not None:
        trips = trips.filter(ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        trips = trips.filter(ts < F.lit(end).cast("timestamp_ntz"))
    return trips


def store_by_month(trips: DataFrame, path: str) -> DataFrame:
    """Staged trips in one folder per start month (``start_month``, such as
    ``2025-03``). Rows are dealt out by start time first, so that the files are
    of even size and each holds a short stretch of time."""
    (trips.withColumn("start_month", F.date_format("started_at", "yyyy-MM"))
     .repartitionByRange("started_at").write.partitionBy("start_month").parquet(path))
    schema = T.StructType([*trips.schema, T.StructField("start_month", T.StringType())])
    return trips.sparkSession.read.schema(schema).parquet(path)


def read_period(by_month: DataFrame, start: str, end: str) -> DataFrame:
    """``within_period`` over trips stored by month; only the folders of the
    months it touches are read."""
    months = F.col("start_month").between(start[:7], end[:7])
    return within_period(by_month.filter(months), start, end).drop("start_month")


def classify_raw_trips(raw: DataFrame, row_id: Sequence[str] = ROW_ID_COLUMNS) -> DataFrame:
    """Every raw row with ``reason``: the first rule that removed it, or NULL
    for the row that becomes a staged trip.

    ``row_id`` columns identify each raw row (exact repeats included). The
    kept copy per ride is chosen as in staging, then by source file and load
    time, then by the row id, so exactly one row is kept; the
    rows are then matched back by row id, a unique key, so the join has no
    hot key even when one ride id holds a large share of the rows.
    """
    load_cols = [c for c in ("source_file", "loaded_at") if c in raw.columns]
    kept = dedupe_raw_trips(raw, extra_order=load_cols + list(row_id))
    kept_reason = type_trips(kept, keep=row_id).select(
        *row_id, F.coalesce(rejection_reason(), F.lit("kept")).alias("_kept_reason"))
    # Both sides grow with the data: never broadcast, sort-merge on the key.
    joined = raw.join(kept_reason.hint("merge"), list(row_id), "left")
    reason = F.coalesce(F.col("_kept_reason"), F.lit("duplicate"))
    return joined.withColumn("reason", F.when(reason != "kept", reason)).drop("_kept_reason")


def rejected_trips(raw: DataFrame, row_id: Sequence[str] = ROW_ID_COLUMNS) -> DataFrame:
    """Quarantine: each raw row that is not staged, with its reason."""
    c = classify_raw_trips(raw, row_id).filter(F.col("reason").isNotNull())
    return c.select("ride_id", "started_at", "ended_at", "start_station_id", "end_station_id",
                    "source_file", F.col("loaded_at").cast("timestamp_ntz"), "reason")


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows per outcome: 'kept' and every rejection reason (0 when none).

    Every raw row first counts as a duplicate; the copy kept of each ride
    then moves from there to its own outcome. No raw row is joined back.
    """
    outcomes = raw.sparkSession.createDataFrame(
        [(r, i) for i, r in enumerate(("kept",) + REJECTION_REASONS)], "reason string, _pos int")
    own = type_trips(dedupe_raw_trips(raw)).select(F.coalesce(rejection_reason(), F.lit("kept")).alias("own"))
    moved = own.select(F.explode(F.array(F.struct(F.col("own").alias("reason"), F.lit(1).alias("n")),
                                         F.struct(F.lit("duplicate").alias("reason"), F.lit(-1).alias("n")))).alias("m")).select("m.*")
    counts = (raw.select(F.lit("duplicate").alias("reason"), F.lit(1).alias("n")).union(moved)
              .groupBy("reason").agg(F.sum("n").alias("rows")))
    return (F.broadcast(outcomes).join(counts, "reason", "left")
            .select("reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "_pos")
            .orderBy("_pos").drop("_pos"))


# -------------------------------------------------------------- weather

def stage_weather(raw: DataFrame) -> DataFrame:
    """One typed reading per local hour, the latest ingestion winning.

    A NULL ``_ingested_at`` counts as later than any stamp. Ties go to the
    smaller readings (NULL last). The hour is not truncated, so a half-hour
    stamp stays its own key; rows whose time does not parse are dropped
    after the choice.
    """
    typed = raw.select(
        parse_local_time("weather_time").alias("weather_hour"),
        *[parse_decimal(src).alias(dst) for src, dst in zip(WEATHER_READINGS, (
            "temp_c", "precip_mm", "wind_kmh", "feels_like_c"))],
        F.col("_ingested_at"),
    )
    order = [F.col("_ingested_at").desc_nulls_first()] + ascending_nulls_last(
        ["temp_c", "precip_mm", "wind_kmh", "feels_like_c"])
    kept = keep_first(typed, ["weather_hour"], order)
    return kept.filter(F.col("weather_hour").isNotNull()).select(*STAGED_WEATHER_COLUMNS)


# ------------------------------------------------------------- holidays

def stage_holidays(raw: DataFrame) -> DataFrame:
    """One name per valid holiday date: the first in code-point order."""
    typed = raw.select(parse_date("holiday_date").alias("holiday_date"),
                       clean_name("holiday_name").alias("holiday_name"))
    typed = typed.filter(F.col("holiday_date").isNotNull())
    return keep_first(typed, ["holiday_date"], [F.asc_nulls_last("holiday_name")])


# ----------------------------------------------------------------- jobs

def stage_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish staged trips from the stored raw trip table."""
    return publish_run(stage_trips(read_growing_table(spark, source_dir, "raw_trips")), "stage_trips")


def dedupe_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed raw trips, one copy per ride id."""
    return dedupe_trips(read_growing_table(spark, source_dir, "raw_trips"))


def stage_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish staged weather from the stored raw weather table."""
    return publish_run(stage_weather(read_table(spark, source_dir, "raw_weather")), "stage_weather")


def stage_holidays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish staged holidays from the stored raw holiday table."""
    return publish_run(stage_holidays(read_table(spark, source_dir, "raw_holidays")), "stage_holidays")


# The one-month build period.
PERIOD_START = "2025-03-01 00:00:00"
PERIOD_END = "2025-04-01 00:00:00"


def trips_within_period_job(spark: SparkSession, source_dir: str,
                            start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Staged trips of one month only, out of a store that serves any month."""
    trips = stage_trips(read_growing_table(spark, source_dir, "raw_trips"))
    return read_period(store_by_month(trips, f"{new_work_dir(spark, 'staged-trips')}/by_month"), start, end)


def rejected_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the quarantine table: raw trip rows with their rejection reason."""
    return publish_run(rejected_trips(read_table_with_row_ids(spark, source_dir, "raw_trips")), "rejected_trips")


def cleaning_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule and rows kept."""
    return cleaning_funnel(read_growing_table(spark, source_dir, "raw_trips"))
