"""Data tests that must fail on bad data, and whole-pipeline invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalwise.operators.quality import Check, run_checks
from pedalwise.plans import marts, pipeline, staging
from pedalwise.sources.context import FetchError
from pedalwise.sources.tables import new_work_dir, path_exists, read_table


def test_checks_report_failures(spark):
    df = spark.createDataFrame(
        [("a", "member"), ("a", "guest"), (None, None), (None, "casual"), ("b", "Guest")],
        "ride_id string, member_casual string")
    checks = [Check("t", "ride_id", "not_null"), Check("t", "ride_id", "unique"),
              Check("t", "member_casual", "accepted_values", ("member", "casual"))]
    got = {(r.column_name, r.check_name): (r.failures, r.passed)
           for r in run_checks({"t": df}, checks).collect()}
    assert got == {("ride_id", "not_null"): (2, False), ("ride_id", "unique"): (1, False),
                   ("member_casual", "accepted_values"): (2, False)}


def test_null_ride_ids_collapse_to_one_trip(spark):
    row = ("R", "classic_bike", "2025-01-01 10:00:00", "2025-01-01 10:10:00", "S", "1", "E", "2",
           "41.8", "-87.6", "41.8", "-87.6", "member")
    rows = [(None,) + row[1:], (None,) + row[1:2] + ("2025-01-01 11:00:00", "2025-01-01 11:30:00")
            + row[4:]]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (
        "ride_id rideable_type started_at ended_at start_station_name start_station_id "
        "end_station_name end_station_id start_lat start_lng end_lat end_lng member_casual").split()))
    trips = staging.stage_trips(raw)
    assert trips.count() == 1
    report = {(r.column_name, r.check_name): r.failures for r in run_checks(
        {"stage_trips": trips}, [c for c in pipeline.DECLARED_CHECKS if c.dataset == "stage_trips"])
        .collect()}
    assert report[("ride_id", "not_null")] == 1 and report[("ride_id", "unique")] == 0


def test_transform_and_test_report_and_published_tables(spark, small_dir):
    raw = [read_table(spark, small_dir, n) for n in ("raw_trips", "raw_weather", "raw_holidays")]
    warehouse = new_work_dir(spark, "test-warehouse")
    report = pipeline.transform_and_test(*raw, warehouse)
    rows = report.collect()
    assert len(rows) == 18
    assert {(r.dataset, r.column_name, r.check_name) for r in rows} == {
        (c.dataset, c.column, c.kind) for c in pipeline.DECLARED_CHECKS}
    staged = spark.table("stage_trips")
    for mart in ("hourly_pattern", "daily_demand", "daypart_demand"):
        total = spark.table(mart).agg(F.sum("rides")).first()[0]
        assert total == staged.count()
    assert spark.table("enrich_trips").count() == staged.count()
    again = pipeline.transform_and_test(*raw, new_work_dir(spark, "test-warehouse"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def _mart_rows(trips, weather, holidays):
    counts = marts.hourly_trip_counts(trips)
    return {
        "hourly": sorted(map(tuple, marts.hourly_pattern(counts).collect())),
        "daily": sorted(map(tuple, marts.daily_demand(counts, weather, holidays).collect()),
                        key=str),
        "rider": sorted(map(tuple, marts.rider_summary(trips).collect()), key=str),
    }


def test_repeated_raw_rows_change_no_mart(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_trips")
    weather = staging.stage_weather(read_table(spark, small_dir, "raw_weather"))
    holidays = staging.stage_holidays(read_table(spark, small_dir, "raw_holidays"))
    once = _mart_rows(staging.stage_trips(raw), weather, holidays)
    twice = _mart_rows(staging.stage_trips(raw.unionByName(raw)), weather, holidays)
    assert once == twice


def test_partitioning_and_time_zone_change_nothing(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_trips")
    base = sorted(map(tuple, staging.stage_trips(raw).collect()), key=str)
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = sorted(map(tuple, staging.stage_trips(raw.repartition(7)).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert base == other


def test_funnel_sums_to_raw_rows_and_matches_rejections(spark, odd_dir):
    funnel = {r.reason: r.rows for r in staging.cleaning_funnel_job(spark, odd_dir).collect()}
    raw_rows = read_table(spark, odd_dir, "raw_trips").count()
    assert sum(funnel.values()) == raw_rows
    assert funnel["kept"] == staging.stage_trips_job(spark, odd_dir).count()
    rejected = staging.rejected_trips_job(spark, odd_dir)
    assert rejected.count() == raw_rows - funnel["kept"]


def test_nightly_refresh_twice_appends_nothing_new(spark, small_dir):
    inputs = [read_table(spark, small_dir, t) for t in
              ("landing_lines", "raw_trips", "weather_payloads", "holiday_payloads")]
    warehouse = new_work_dir(spark, "test-nightly")
    first = sorted(map(tuple, pipeline.nightly_refresh(*inputs, warehouse).collect()))
    appended = spark.read.parquet(f"{warehouse}/raw_trips_landed").count()
    second = sorted(map(tuple, pipeline.nightly_refresh(*inputs, warehouse).collect()))
    assert first == second
    assert spark.read.parquet(f"{warehouse}/raw_trips_landed").count() == appended > 0
    staged = spark.table("stage_trips").count()
    assert staged == staging.stage_trips(pipeline.append_landed_files(
        inputs[0], inputs[1], f"{warehouse}/raw_trips_landed")).count()


def test_nightly_refresh_fails_before_replacing_without_good_weather(spark, small_dir):
    payloads = read_table(spark, small_dir, "weather_payloads").withColumn("status_code", F.lit(502))
    inputs = [read_table(spark, small_dir, "landing_lines"), read_table(spark, small_dir, "raw_trips"),
              payloads, read_table(spark, small_dir, "holiday_payloads")]
    warehouse = new_work_dir(spark, "test-nightly-bad")
    with pytest.raises(FetchError):
        pipeline.nightly_refresh(*inputs, warehouse)
    assert not path_exists(spark, f"{warehouse}/raw_weather")
