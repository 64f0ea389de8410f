"""The end-to-end refresh: load, fetch context, transform, publish, test.

``transform_and_test`` rebuilds every staged, enriched and mart dataset from
the raw tables as they stand and then runs the 18 declared data tests on
what was just published. ``nightly_refresh`` first appends newly landed
trip files and replaces the weather and holiday tables from stored
responses. Tests run last, so a failing test never blocks publishing.

Staged trips are written once and every later step reads the stored copy,
so the raw trips are deduplicated exactly once per run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions import DAYPART_LABELS, RIDER_TYPES, parse_local_time
from pedalwise.operators.joins import bounded_broadcast
from pedalwise.operators.quality import Check, run_checks
from pedalwise.plans.marts import (
    daily_demand,
    daypart_demand,
    enrich_trips,
    hourly_pattern,
    hourly_trip_counts,
    rider_summary,
)
from pedalwise.plans.staging import stage_holidays, stage_trips, stage_weather
from pedalwise.sources import context
from pedalwise.sources.landing import file_lines, parse_trip_lines, split_lines
from pedalwise.sources.loads import context_rows, load_lines, raw_row_counts
from pedalwise.sources.schemas import TRIP_COLUMNS
from pedalwise.sources.tables import (
    new_work_dir,
    path_exists,
    publish,
    read_growing_table,
    read_table,
    rewrite_folders,
    store,
)
from pedalwise.streaming.csv_load import load_new_csv_files, loaded_files, loaded_lines, loaded_trips

# The 18 declared data tests, in report order.
DECLARED_CHECKS = (
    Check("stage_trips", "ride_id", "unique"),
    Check("stage_trips", "ride_id", "not_null"),
    Check("stage_trips", "member_casual", "not_null"),
    Check("stage_trips", "member_casual", "accepted_values", RIDER_TYPES),
    Check("stage_trips", "trip_hour", "not_null"),
    Check("stage_weather", "weather_hour", "unique"),
    Check("stage_weather", "weather_hour", "not_null"),
    Check("stage_holidays", "holiday_date", "unique"),
    Check("stage_holidays", "holiday_date", "not_null"),
    Check("enrich_trips", "ride_id", "unique"),
    Check("enrich_trips", "ride_id", "not_null"),
    Check("daily_demand", "rides", "not_null"),
    Check("daily_demand", "member_casual", "accepted_values", RIDER_TYPES),
    Check("daypart_demand", "rides", "not_null"),
    Check("daypart_demand", "daypart", "accepted_values", DAYPART_LABELS),
    Check("daypart_demand", "member_casual", "accepted_values", RIDER_TYPES),
    Check("rider_summary", "member_casual", "unique"),
    Check("rider_summary", "member_casual", "not_null"),
)


def build_datasets(raw_trips: DataFrame, raw_weather: DataFrame, raw_holidays: DataFrame,
                   warehouse: str, parallel_jobs: int = 4) -> dict[str, DataFrame]:
    """Stage, enrich and build the four marts, publishing each under
    ``warehouse``. Returns the published datasets by name.

    Datasets that do not depend on each other are written by concurrent
    Spark jobs (the three staged inputs first, then enrichment and the four
    marts, which read the published staged tables).
    """
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        staged = {
            "stage_trips": pool.submit(publish, stage_trips(raw_trips), "stage_trips", warehouse),
            "stage_weather": pool.submit(publish, stage_weather(raw_weather), "stage_weather",
                                         warehouse),
            "stage_holidays": pool.submit(publish, stage_holidays(raw_holidays), "stage_holidays",
                                          warehouse),
        }
        out = {name: f.result() for name, f in staged.items()}
        trips, weather, holidays = out["stage_trips"], out["stage_weather"], out["stage_holidays"]
        # One small table of counts per start hour feeds three marts.
        counts = store(hourly_trip_counts(trips), f"{warehouse.rstrip('/')}/hourly_counts")
        derived = {
            "enrich_trips": enrich_trips(trips, weather, holidays),
            "hourly_pattern": hourly_pattern(counts),
            "daily_demand": daily_demand(counts, weather, holidays),
            "daypart_demand": daypart_demand(counts, weather),
            "rider_summary": rider_summary(trips),
        }
        futures = {name: pool.submit(publish, df, name, warehouse) for name, df in derived.items()}
        out.update({name: f.result() for name, f in futures.items()})
    return out


def quality_report(datasets: dict[str, DataFrame]) -> DataFrame:
    """The 18 declared tests with their failure counts."""
    return run_checks(datasets, DECLARED_CHECKS)


def transform_and_test(raw_trips: DataFrame, raw_weather: DataFrame, raw_holidays: DataFrame,
                       warehouse: str) -> DataFrame:
    """Rebuild and publish all datasets, then return the test report.

    The report is computed eagerly and stored with the datasets, so it
    describes exactly the tables just published.
    """
    datasets = build_datasets(raw_trips, raw_weather, raw_holidays, warehouse)
    return publish(quality_report(datasets), "quality_report", warehouse)


def new_file_rows(lines: DataFrame, raw_table: DataFrame) -> DataFrame:
    """Raw trip rows of landed files whose name the raw table does not hold.

    The set of loaded file names is small (one per landed file) and
    size-checked before it is broadcast for the anti-join. ``loaded_at`` of
    the new rows is the file's landing time.
    """
    loaded = bounded_broadcast(raw_table.select(F.col("source_file").alias("file_name")).distinct())
    fresh = lines.join(loaded, "file_name", "left_anti")
    landed = fresh.groupBy("file_name").agg(F.min("landed_at").alias("loaded_at"))
    rows = parse_trip_lines(fresh)
    return rows.join(bounded_broadcast(landed.withColumnRenamed("file_name", "source_file")),
                     "source_file", "left").drop("line_no")


def append_landed_files(lines: DataFrame, raw_trips: DataFrame, appended_path: str) -> DataFrame:
    """Append rows of not-yet-loaded landed files to ``appended_path`` and
    return the whole raw trip table: the existing rows plus every appended
    file. Existing rows are never rewritten; a run without new files
    appends nothing."""
    spark = raw_trips.sparkSession
    cols = raw_trips.columns
    current = raw_trips
    if path_exists(spark, appended_path):
        current = raw_trips.unionByName(spark.read.parquet(appended_path).select(*cols))
    new_rows = new_file_rows(lines, current).select(
        *[F.col(c).cast(raw_trips.schema[c].dataType) for c in cols])
    new_rows.write.mode("append").parquet(appended_path)
    return raw_trips.unionByName(spark.read.parquet(appended_path).select(*cols))


def nightly_refresh(landing_lines: DataFrame, raw_trips: DataFrame,
                    weather_payloads: DataFrame, holiday_payloads: DataFrame,
                    warehouse: str) -> DataFrame:
    """One full refresh; returns the data-test report of this run.

    Order: append new landing files to the raw trips; compute the span;
    build the new weather and holiday tables from the stored responses and
    fail *before* replacing anything when a response is bad; replace them;
    then transform, publish and test.
    """
    base = warehouse.rstrip("/")
    if context.good_weather_payloads(weather_payloads).limit(1).count() == 0:
        raise context.FetchError("no good weather response: raw weather is left unchanged")
    all_trips = append_landed_files(landing_lines, raw_trips, f"{base}/raw_trips_landed")
    span = context.trip_span(all_trips)
    weather = context.latest_good_weather(weather_payloads)
    holidays = context.holidays_for_span(holiday_payloads, span)
    # Computed before either is replaced: a bad answer leaves both old tables.
    holidays = store(holidays, f"{base}/incoming")
    return transform_and_test(all_trips, publish(weather, "raw_weather", base),
                              publish(holidays, "raw_holidays", base), base)


def refresh_context(span: DataFrame, warehouse: str, weather_service: str, holiday_service: str,
                    **fetch_options) -> DataFrame:
    """Ask both services about the span of the trips; returns the attempts.

    Raw weather is replaced if its request succeeded, raw holidays if the
    request of every year did; otherwise they stay as they are. All attempts
    are stored, one row each, with ``request`` naming what was asked for.
    """
    base = warehouse.rstrip("/")
    weather = store(context.fetch_attempts(
        context.weather_requests(span), partial(context.weather_url, weather_service),
        is_good=context.is_weather_answer, **fetch_options), f"{base}/weather_attempts")
    holidays = store(context.fetch_attempts(
        context.holiday_requests(span), partial(context.holiday_url, holiday_service),
        is_good=context.is_holiday_answer, **fetch_options), f"{base}/holiday_attempts")
    if not weather.filter("succeeded").isEmpty():
        publish(context.latest_good_weather(context.good_answers(weather)), "raw_weather", base)
    if not has_failed(holidays, "year"):
        publish(context.holidays_for_span(context.good_answers(holidays), span), "raw_holidays", base)
    columns = context.ATTEMPT_SCHEMA.names
    return weather.select(F.lit("weather").alias("request"), *columns).unionByName(
        holidays.select(F.concat(F.lit("holidays "), "year").alias("request"), *columns))


def has_failed(attempts: DataFrame, request: str = "request") -> bool:
    """Whether any request is left without a good answer."""
    return not attempts.groupBy(request).agg(F.bool_or("succeeded").alias("ok")).filter("not ok").isEmpty()


def fetch_and_transform(trips: DataFrame, warehouse: str, weather_service: str, holiday_service: str,
                        **fetch_options) -> DataFrame:
    """Fetch the context of raw trips, then build, store and test all datasets.
    A request that stays without a good answer fails the run before that."""
    base = warehouse.rstrip("/")
    span = store(context.trip_span(trips), f"{base}/trip_span")
    attempts = refresh_context(span, base, weather_service, holiday_service, **fetch_options)
    if has_failed(attempts):
        faults = attempts.filter("not succeeded").agg(F.max_by("fault", "requested_at")).first()[0]
        raise context.FetchError(f"no good answer after all retries: {faults}")
    spark = trips.sparkSession
    return transform_and_test(trips, spark.table("raw_weather"), spark.table("raw_holidays"), base)


def files_to_marts(spark: SparkSession, csv_folder: str, warehouse: str, weather_service: str,
                   holiday_service: str, **fetch_options) -> DataFrame:
    """Whole run on an empty store; returns the data-test report.

    Loads a folder of trip CSV files, asks both services about the span of
    the trips, and builds, stores and tests all datasets. ``fetch_options`` go to
    ``context.fetch_attempts``.
    """
    trips = load_lines(split_lines(file_lines(spark, csv_folder), TRIP_COLUMNS), "raw_trips", warehouse)
    return fetch_and_transform(trips, warehouse, weather_service, holiday_service, **fetch_options)


def folders_to_marts(spark: SparkSession, trip_folder: str, weather_folder: str, holiday_folder: str,
                     warehouse: str) -> DataFrame:
    """First set-up without network; returns the data-test report.

    Replaces the three raw tables by what the CSV files of their folders hold,
    publishes the rows of each as ``raw_row_counts``, and builds, stores and
    tests all datasets. Weather counts as ingested when its file was last
    changed, so the later of two deliveries of a month wins.
    """
    raw = {"raw_trips": load_lines(split_lines(file_lines(spark, trip_folder), TRIP_COLUMNS), "raw_trips", warehouse)}
    for name, folder in (("raw_weather", weather_folder), ("raw_holidays", holiday_folder)):
        raw[name] = load_lines(context_rows(file_lines(spark, folder), name), name, warehouse)
    publish(raw_row_counts(raw), "raw_row_counts", warehouse)
    return transform_and_test(*raw.values(), warehouse)


RUN_HISTORY = ("new_files long, new_rows long, start_date date, end_date date, rides long, holiday_rides long, "
               "cold_rides long, run_date date")


def load_deliveries(spark: SparkSession, csv_folder: str, warehouse: str, run_date: date, weather_service: str,
                    holiday_service: str, **fetch_options) -> DataFrame:
    """One run over a growing folder of trip CSV files; returns the history of
    all runs, one row per ``run_date``.

    Loads the files that no earlier run loaded, fetches weather and holidays for
    the span of all trips so far and rebuilds the datasets. While no start time
    parses there is no span, and the run ends after loading. A run that failed
    can be repeated under its date; repeating a finished one changes nothing.
    """
    base = warehouse.rstrip("/")
    landed = f"{base}/landed_trips"
    load_new_csv_files(spark, csv_folder, landed, f"{base}/landed_trips_checkpoint", run_date.isoformat())
    trips = loaded_trips(spark, landed)
    own = loaded_files(spark, landed).filter(F.col("run") == run_date.isoformat())
    batches = [r.batch for r in own.select("batch").distinct().collect()]
    rows = loaded_lines(spark, landed).filter(F.col("well_formed") & F.col("batch").isin(batches))
    found = {"new_files": own.count(), "new_rows": rows.count(), "start_date": None, "end_date": None,
             "rides": 0, "holiday_rides": 0, "cold_rides": 0, "run_date": run_date}
    if not trips.filter(parse_local_time("started_at").isNotNull()).isEmpty():
        fetch_and_transform(trips, base, weather_service, holiday_service, **fetch_options)
        found |= context.trip_span(trips).first().asDict()
        rides = F.col("rides")
        found |= spark.table("daily_demand").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in (
            ("rides", rides), ("holiday_rides", F.when(F.col("is_holiday"), rides)),
            ("cold_rides", F.when(F.col("temp_bucket") == "cold", rides)))]).first().asDict()
    history = f"{base}/run_history"
    row = [found[c.split()[0]] for c in RUN_HISTORY.split(", ")]
    rewrite_folders(spark.createDataFrame([row], RUN_HISTORY), history, "run_date")
    return spark.read.schema(RUN_HISTORY).parquet(history)


# ----------------------------------------------------------------- jobs

def transform_and_test_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild, publish and test from the stored raw tables."""
    return transform_and_test(read_growing_table(spark, source_dir, "raw_trips"),
                              read_table(spark, source_dir, "raw_weather"),
                              read_table(spark, source_dir, "raw_holidays"),
                              new_work_dir(spark, "warehouse"))


def quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 data tests over freshly built datasets."""
    return transform_and_test_job(spark, source_dir)


def nightly_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full refresh over the stored landing lines, trips and responses."""
    return nightly_refresh(read_growing_table(spark, source_dir, "landing_lines"),
                           read_growing_table(spark, source_dir, "raw_trips"),
                           read_table(spark, source_dir, "weather_payloads"),
                           read_table(spark, source_dir, "holiday_payloads"),
                           new_work_dir(spark, "warehouse"))
