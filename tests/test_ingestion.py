"""Landing-file parsing, payload ingestion, requests and export.

Payload bodies and HTTP answers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from pedalwise.plans import pipeline
from pedalwise.sources import context
from pedalwise.sources.loads import export_holidays_csv, load_context_lines, load_trip_lines
from pedalwise.sources.tables import new_work_dir, publish
from pedalwise.streaming import csv_load

HEADER = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
          "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual")
T0 = dt.datetime(2025, 2, 1, 5)


def lines_df(spark, lines, name="landing/f.csv"):
    rows = [(name, T0, i + 1, line) for i, line in enumerate([HEADER] + lines)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, "
                                       "line_no long, line string")


def span(spark, lo, hi):
    return spark.createDataFrame([(dt.date.fromisoformat(lo), dt.date.fromisoformat(hi))],
                                 "start_date date, end_date date")


def test_holiday_requests_cover_every_year(spark):
    got = [r.year for r in context.holiday_requests(span(spark, "2021-12-30", "2023-01-02"))
           .orderBy("year").collect()]
    assert got == [2021, 2022, 2023]


def test_weather_request_matches_span(spark):
    r = context.weather_requests(span(spark, "2025-01-01", "2025-06-30")).first()
    assert (r.start_date, r.end_date, r.timezone, r.timeout_s) == (
        "2025-01-01", "2025-06-30", "America/Chicago", 120)
    assert r.variables == "temperature_2m,precipitation,wind_speed_10m,apparent_temperature"


def test_trip_span_fails_without_parseable_start(spark):
    raw = spark.createDataFrame([("x", "not-a-time")], "ride_id string, started_at string")
    with pytest.raises(Exception, match="no parseable trip start"):
        context.trip_span(raw).collect()


def weather_payload(pid, when, status, body):
    return (pid, when, status, body)


WEATHER_DDL = "payload_id long, requested_at timestamp_ntz, status_code int, body string"


def test_weather_zip_stops_at_shortest_array(spark):
    body = json.dumps({"hourly": {"time": ["t1", "t2", "t3"], "temperature_2m": [1.5, None],
                                  "precipitation": [0, 1, 2], "wind_speed_10m": [1, 2, 3],
                                  "apparent_temperature": [1, 2, 3]}})
    df = spark.createDataFrame([weather_payload(1, T0, 200, body)], WEATHER_DDL)
    rows = context.latest_good_weather(df).orderBy("weather_time").collect()
    assert [(r.weather_time, r.temperature_2m) for r in rows] == [("t1", "1.5"), ("t2", None)]
    assert rows[0]._ingested_at == T0


def test_latest_good_weather_payload_wins(spark):
    good = json.dumps({"hourly": {k: ["a"] for k in context.WEATHER_ARRAYS}})
    newer = json.dumps({"hourly": {k: ["b"] for k in context.WEATHER_ARRAYS}})
    rows = [weather_payload(1, T0, 200, good),
            weather_payload(2, T0 + dt.timedelta(days=1), 200, newer),
            weather_payload(3, T0 + dt.timedelta(days=2), 502, "<html>bad gateway</html>"),
            weather_payload(4, T0 + dt.timedelta(days=3), 200, json.dumps({"latitude": 1})),
            weather_payload(5, T0 + dt.timedelta(days=4), 200, json.dumps({"hourly": [1]}))]
    got = context.latest_good_weather(spark.createDataFrame(rows, WEATHER_DDL)).collect()
    assert [r.weather_time for r in got] == ["b"]


HOLIDAY_DDL = "payload_id long, requested_at timestamp_ntz, year int, country string, " \
              "status_code int, body string"


def holidays_body(*items):
    return json.dumps([{"date": d, "localName": "x", "name": n} for d, n in items])


def test_holidays_inside_span_from_latest_good_payload(spark):
    rows = [
        (1, T0, 2022, "US", 200, "[]"),
        (2, T0 + dt.timedelta(hours=1), 2022, "US", 200,
         holidays_body(("2022-01-14", "Start"), ("2022-03-01", "Mid"), ("2022-03-01", "Twice"),
                       ("2022-06-18", "End"), ("2022-07-04", "Outside"))),
        (3, T0 + dt.timedelta(hours=2), 2022, "US", 503, "Service Unavailable"),
    ]
    got = context.holidays_for_span(spark.createDataFrame(rows, HOLIDAY_DDL),
                                    span(spark, "2022-01-14", "2022-06-18"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("2022-01-14", "Start"), ("2022-03-01", "Mid"), ("2022-03-01", "Twice"),
        ("2022-06-18", "End")]


def test_holidays_fail_when_a_year_has_no_good_payload(spark):
    rows = [(1, T0, 2022, "US", 200, "[]"), (2, T0, 2023, "US", 503, "down")]
    out = context.holidays_for_span(spark.createDataFrame(rows, HOLIDAY_DDL),
                                    span(spark, "2022-12-30", "2023-01-02"))
    with pytest.raises(Exception, match="no good holiday payload for year 2023"):
        out.collect()


def fetch(reqs, transport, **options):
    return context.fetch_attempts(reqs, lambda r: context.holiday_url("http://h", r), transport,
                                  context.is_holiday_answer, sleep=lambda seconds: None, **options)


def test_every_request_gets_a_good_answer_or_the_fetch_fails(spark):
    reqs = context.holiday_requests(span(spark, "2021-12-30", "2022-01-02"))

    def ok(url, timeout):
        return 200, f'[{{"date": "2022-01-01", "name": "{url[-7:]}"}}]'

    def failing(url, timeout):
        return (503, "down") if "2022" in url else (200, "[]")

    got = context.good_answers(fetch(reqs, ok))
    assert sorted((r.year, r.status_code) for r in got.collect()) == [(2021, 200), (2022, 200)]
    with pytest.raises(Exception, match="after 3 retries: HTTP 503"):
        context.good_answers(fetch(reqs, failing)).collect()


class FailsFirst:
    """A made-up service that fails a number of times before it answers."""

    def __init__(self, times, body):
        self.left, self.body = times, body

    def __call__(self, url, timeout):
        self.left -= 1
        if self.left == 0:
            raise TimeoutError("made up")
        return (200, "{}") if self.left > 0 else (200, self.body)


def test_retries_pause_on_a_replaceable_clock(spark, tmp_path):
    reqs = context.holiday_requests(span(spark, "2022-01-01", "2022-01-02"))

    def sleep(seconds):
        with open(tmp_path / "slept", "a") as log:
            log.write(f"{seconds}\n")

    attempts = context.fetch_attempts(reqs, lambda r: "http://h", FailsFirst(3, "[]"), context.is_holiday_answer, sleep=sleep)
    assert [(r.attempt_no, r.waited_s, r.succeeded, r.body) for r in attempts.collect()] == [
        (1, 0, False, "{}"), (2, 120, False, "{}"), (3, 240, False, None), (4, 360, True, "[]")]
    assert (tmp_path / "slept").read_text().split() == ["120"] * 3
    with pytest.raises(Exception, match="after 3 retries: made up"):
        context.good_answers(fetch(reqs, FailsFirst(4, "[]"))).collect()


def test_context_files_fill_both_tables(spark):
    """The lines are made up for the test."""
    long = '"' + 'a""' * 20_000 + '"'
    files = {"landing/weather/a.csv": ["h", '2025-01-01T00:00,"1.50",,\\N,""\r', "x,1", "", 'x,5" y,1,2,3', 'x,1,2,3,"4'],
             "landing/holidays/b.csv": ["h", '2025-01-01,"New, ""Year"""', "2025-01-02," + long, '"2025-01-03,x'],
             "landing/other.csv": ["h", "1,2"]}
    rows = [(name, dt.datetime(2025, 2, 1), i, line) for name, lines in files.items()
            for i, line in enumerate(lines, start=1)]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no long, line string")
    for _ in range(2):
        target = new_work_dir(spark, "test-context")
        got = {(r.raw_table, r.line_no): (r.fields, r._ingested_at) for r in load_context_lines(lines, target).collect()}
        assert got == {
            ("raw_weather", 2): (["2025-01-01T00:00", "1.50", None, None, ""], dt.datetime(2025, 2, 1)),
            ("raw_weather", 5): (["x", '5" y', "1", "2", "3"], dt.datetime(2025, 2, 1)),
            ("raw_holidays", 2): (["2025-01-01", 'New, "Year"'], None),
            ("raw_holidays", 3): (["2025-01-02", 'a"' * 20_000], None)}
        assert spark.table("raw_weather").count() == 2
        assert spark.table("raw_weather_load_report").first().malformed_lines == 3


def test_export_holidays_csv_round_trip(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 'New, "Year"'), (dt.date(2025, 3, 17), ""),
         (dt.date(2025, 5, 5), None)], "holiday_date date, holiday_name string")
    path = f"{new_work_dir(spark, 'test-export')}/h"
    got = sorted(tuple(r) for r in export_holidays_csv(df, path).collect())
    assert got == [("2025-01-01", 'New, "Year"'), ("2025-03-17", ""), ("2025-05-05", None)]
    text = spark.read.text(path).collect()
    assert text[0].value == "holiday_date,holiday_name"
    assert sum(1 for r in text if r.value.startswith("holiday_date")) == 1


def write_file(folder, name, lines, newline="\n"):
    with open(f"{folder.removeprefix('file:')}/{name}", "w", newline="") as file:
        file.write(newline.join(lines) + newline)


def test_new_csv_files_load_once(spark):
    work = new_work_dir(spark, "test-new-files")
    folder = new_work_dir(spark, "test-new-files")
    line = "{},classic_bike,2025-01-01 10:00:00,2025-01-01 10:10:00,S,1,E,2,1,2,3,4,casual"

    def load(run):
        csv_load.load_new_csv_files(spark, folder, f"{work}/trips", f"{work}/state", run)
        return sorted(r.ride_id for r in csv_load.loaded_trips(spark, f"{work}/trips").collect())

    assert load("none") == []
    write_file(folder, "a.csv", [HEADER, line.format("A"), "broken"])
    write_file(folder, "header only.csv", [HEADER])
    assert load("first") == load("again") == ["A"]
    write_file(folder, "a.csv", [HEADER, line.format("CHANGED")])
    write_file(folder, "b%20.csv", [HEADER, line.format("B")])
    assert load("second") == ["A", "B"]
    assert sorted(r.run for r in csv_load.loaded_files(spark, f"{work}/trips").collect()) == ["first", "first", "second"]
    assert csv_load.loaded_lines(spark, f"{work}/trips").filter("not well_formed").count() == 1


def test_a_failed_write_keeps_the_published_table(spark):
    work = new_work_dir(spark, "test-publish")
    assert publish(spark.range(3), "made_up_table", work).count() == 3
    broken = spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up")).cast("long")))
    with pytest.raises(Exception, match="made up"):
        publish(broken, "made_up_table", work)
    assert spark.table("made_up_table").count() == spark.newSession().table("made_up_table").count() == 3
    publish(spark.range(5), "made_up_table", work)
    assert spark.newSession().table("made_up_table").count() == 5
    publish(spark.range(2).selectExpr("id", "'x' AS other"), "made_up_table", work)
    assert spark.table("made_up_table").columns == ["id", "other"]


def test_load_writes_rows_and_counts_malformed_lines(spark):
    good = "A,classic_bike,2025-01-01 10:00:00,2025-01-01 10:10:00,S,1,E,2,1,2,3,4,casual"
    target = new_work_dir(spark, "test-load")
    raw = load_trip_lines(lines_df(spark, [good, "broken,line", ""]), target)
    assert raw.count() == 1
    report = spark.table("raw_trips_load_report").first()
    assert (report.data_lines, report.loaded_rows, report.malformed_lines) == (3, 1, 2)


TRIP = "{},classic_bike,2025-01-0{} 10:00:00,2025-01-0{} 10:10:00,S,1,E,2,41.9,-87.6,41.9,-87.6,member"


def answer(url, timeout):
    """Made-up answers of both services."""
    if "/2025/US" in url:
        return 200, '[{"date": "2025-01-01", "name": "New Year"}]'
    return 200, ('{"hourly": {"time": ["2025-01-01T10:00"], "temperature_2m": [3.5], "precipitation": [0.0], '
                 '"wind_speed_10m": [9.0], "apparent_temperature": [1.0]}}')


def no_answer(url, timeout):
    raise ConnectionError("made up")


SERVICES = {"weather_service": "http://w", "holiday_service": "http://h", "sleep": lambda seconds: None}


def test_one_run_from_csv_files_to_marts(spark):
    folder = new_work_dir(spark, "test-files")
    write_file(folder, "trips.csv", [HEADER, TRIP.format("A", 1, 1), TRIP.format("B", 1, 1)])
    report = pipeline.files_to_marts(spark, folder, new_work_dir(spark, "test-marts"), transport=answer, **SERVICES)
    assert report.count() == 18 and all(r.passed for r in report.collect())
    day = spark.newSession().table("daily_demand").first()
    assert (day.rides, day.avg_temp_c, day.is_holiday) == (2, 3.5, True)


def test_runs_over_a_growing_folder(spark):
    folder, store = (new_work_dir(spark, "test-deliveries") for _ in range(2))

    def run(day, transport=answer):
        history = pipeline.load_deliveries(spark, folder, store, dt.date(2025, 2, day), transport=transport, **SERVICES)
        return [tuple(r)[:7] for r in sorted(history.collect(), key=lambda r: r.run_date)]

    write_file(folder, "a.csv", [HEADER, "A,classic_bike,no time" + "," * 10, "broken"])
    first = (1, 1, None, None, 0, 0, 0)
    assert run(1, no_answer) == [first]
    write_file(folder, "b.csv", [HEADER, TRIP.format("B", 1, 1), TRIP.format("C", 2, 2)])
    new_year, next_day = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    second = (1, 2, new_year, next_day, 2, 1, 1)
    assert run(2) == run(2) == [first, second]
    write_file(folder, "c.csv", [HEADER, TRIP.format("D", 2, 2)])
    with pytest.raises(context.FetchError, match="made up"):
        run(3, no_answer)
    assert spark.table("daily_demand").agg(F.sum("rides")).first()[0] == 2  # the old marts stay readable
    assert run(3)[-1] == (1, 1, new_year, next_day, 3, 1, 1)


def test_first_set_up_from_three_folders(spark):
    trips, weather, holidays = (new_work_dir(spark, "test-folders") for _ in range(3))
    write_file(trips, "a.csv", [HEADER, TRIP.format("A", 1, 1), "broken"])
    write_file(holidays, "h.csv", ["holiday_date,holiday_name", "2025-01-01,New Year"])
    for name, degrees, changed in (("new.csv", 2, 2_000_000_000), ("old.csv", 30, 1_000_000_000)):
        write_file(weather, name, ["h", f"2025-01-01T10:00,{degrees},0,1,1"])
        os.utime(f"{weather.removeprefix('file:')}/{name}", (changed, changed))
    for _ in range(2):
        report = pipeline.folders_to_marts(spark, trips, weather, holidays, new_work_dir(spark, "test-marts"))
        assert all(r.passed for r in report.collect())
        assert {r.table_name: r.rows for r in spark.table("raw_row_counts").collect()} == {
            "raw_trips": 1, "raw_weather": 2, "raw_holidays": 1}
        assert [(r.rides, r.avg_temp_c) for r in spark.newSession().table("daypart_demand").collect()] == [(1, 2.0)]
