"""Physical plan shapes that keep the jobs scalable."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pedalwise.plans import marts, staging, weather_reports
from pedalwise.sources.tables import read_table


def full_plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def plan_text(df) -> str:
    """The operator tree of the formatted plan (without the details)."""
    return full_plan(df).split("\n\n")[0]


def test_dedupe_limits_each_key_before_the_shuffle(spark, small_dir):
    tree = plan_text(staging.stage_trips(read_table(spark, small_dir, "raw_trips")))
    assert tree.count("WindowGroupLimit") == 2
    # One top-1 runs after the hash exchange and one below it, map-side.
    exchange = tree.index("Exchange")
    assert tree.index("WindowGroupLimit") < exchange < tree.rindex("WindowGroupLimit")


def test_enrichment_broadcasts_both_dimensions(spark, small_dir):
    trips, weather, holidays = marts.staged_inputs(spark, small_dir)
    text = plan_text(marts.enrich_trips(trips, weather, holidays))
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text


def test_marts_aggregate_before_joining_weather(spark, small_dir):
    trips, weather, holidays = marts.staged_inputs(spark, small_dir)
    tree = plan_text(marts.daily_demand(marts.hourly_trip_counts(trips), weather, holidays))
    assert "SortMergeJoin" not in tree
    # The trips reach the joins only through aggregations: every scan of the
    # cached trips is printed below an aggregate.
    lines = tree.splitlines()
    scans = [i for i, line in enumerate(lines) if "InMemoryTableScan" in line]
    for i in scans:
        above = [line for line in lines[:i] if "HashAggregate" in line]
        assert above


def test_scan_prunes_columns(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_trips")
    text = full_plan(raw.select("member_casual").groupBy("member_casual").count())
    assert "ReadSchema: struct<member_casual:string>" in text


def test_weather_reports_stage_the_trips_once(spark, small_dir):
    for job in (weather_reports.rain_vs_dry_hours_job, weather_reports.hourly_temperature_response_job):
        # What is left to run reads stored hourly counts, not the raw trips.
        assert not [f for f in job(spark, small_dir).inputFiles() if "raw_trips" in f]


def test_staging_computes_times_without_decimals(spark, small_dir):
    trips = staging.stage_trips(read_table(spark, small_dir, "raw_trips"))
    assert "decimal(" not in full_plan(trips.select("start_station_id", "end_station_id", "trip_duration_min"))
