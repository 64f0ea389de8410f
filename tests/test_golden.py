"""Hand-built trips, weather and holidays with their expected marts.

All rows are invented for the tests. Each trip exercises one cleaning rule:
a later duplicate, boundary cases of the 24-hour and 60-second rules, the
UNKNOWN case of the false-start rule, an unparseable earliest copy and a
trip outside the service area without weather.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pedalwise.plans.marts import (
    daily_demand,
    daypart_demand,
    enrich_trips,
    hourly_pattern,
    hourly_trip_counts,
    rider_summary,
)
from pedalwise.plans.staging import stage_holidays, stage_trips, stage_weather
from pedalwise.sources.context import trip_span

TRIP_COLS = ("ride_id rideable_type started_at ended_at start_station_name start_station_id "
             "end_station_name end_station_id start_lat start_lng end_lat end_lng member_casual")


def _trip(rid, start, end, a, b, lat, lng, rider):
    name = (lambda s: None if s is None else f"Station {s[1:]}")
    return (rid, "classic_bike", start, end, name(a), a, name(b), b, lat, lng, lat, lng, rider)


TRIPS = [
    _trip("A", "2022-01-17 08:05:00", "2022-01-17 08:15:00", "S1", "S2", "41.88", "-87.63", "member"),
    _trip("A", "2022-01-17 08:06:00", "2022-01-17 08:30:00", "S1", "S2", "41.88", "-87.63", "member"),
    _trip("B", "2022-01-17 08:40:00", "2022-01-17 09:00:00", None, "S2", "41.6", "-88.0", " Member "),
    _trip("C", "2022-01-17 17:00:00", "2022-01-17 17:00:30", "S1", "S1", "41.88", "-87.63", "casual"),
    _trip("D", "2022-01-17 17:10:00", "2022-01-17 17:10:30", "S1", None, "41.88", "-87.63", "casual"),
    _trip("E", "2022-01-17 17:20:00", "2022-01-17 17:20:30", None, None, "41.88", "-87.63", "casual"),
    _trip("F", "2022-01-17 18:00:00", "2022-01-17 18:01:00", "S1", "S1", "41.88", "-87.63", "member"),
    _trip("G", "2022-01-15 10:00:00", "2022-01-16 10:59:00", "S1", "S2", "41.88", "-87.63", "casual"),
    _trip("H", "2022-01-15 10:59:00", "2022-01-16 11:00:00", "S1", "S2", "41.88", "-87.63", "casual"),
    _trip("I", "2022-01-15 12:00:00", "2022-01-15 12:00:00", "S1", "S2", "41.88", "-87.63", "member"),
    _trip("J", "not-a-time", "2022-01-16 00:10:00", "S2", "S1", "41.88", "-87.63", "casual"),
    _trip("J", "2022-01-15 23:30:00", "2022-01-16 00:10:00", "S2", "S1", "n/a", "-87.63", "casual"),
    _trip("K", "2022-01-14 13:00:00", "2022-01-14 12:00:00", "S1", "S2", "41.88", "-87.63", "member"),
    _trip("K", "2022-01-14 14:00:00", "2022-01-14 14:10:00", "S1", "S2", "41.88", "-87.63", "member"),
    _trip("L", "2022-06-18 15:00:00", "2022-06-18 15:30:00", "S1", "S2", "45.6", "-73.8", "member"),
]

STAMP = dt.datetime(2022, 7, 2)
WEATHER = [
    ("2022-01-17T08:00", "-4", "0", "10", "-9", STAMP),
    ("2022-01-17T08:00", "99", "9", "99", "99", dt.datetime(2022, 7, 1)),
    ("2022-01-17T12:00", "0", "7", "50", "-5", STAMP),
    ("2022-01-17T17:00", "-2", "1.0", "20", "-8", STAMP),
    ("2022-01-17T18:00", "-3", "1.5", "30", "-10", STAMP),
    ("2022-01-15T10:00", "5", "0", "8", "2", STAMP),
    ("2022-01-15T23:00", "n/a", "0", "12", "1", STAMP),
    ("not-a-time", "1", "1", "1", "1", STAMP),
]
WEATHER_COLS = ("weather_time string, temperature_2m string, precipitation string, "
                "wind_speed_10m string, apparent_temperature string, _ingested_at timestamp_ntz")

HOLIDAYS = [("2022-01-17", " State Day"), ("2022-01-17", "King Day"), ("not-a-date", "Broken")]


@pytest.fixture(scope="module")
def golden(spark):
    raw = spark.createDataFrame(TRIPS, ", ".join(f"{c} string" for c in TRIP_COLS.split()))
    weather = stage_weather(spark.createDataFrame(WEATHER, WEATHER_COLS))
    holidays = stage_holidays(spark.createDataFrame(HOLIDAYS, "holiday_date string, holiday_name string"))
    trips = stage_trips(raw)
    return raw, trips, weather, holidays


def d(s):
    return dt.date.fromisoformat(s)


def test_seven_trips_survive(golden):
    _, trips, _, _ = golden
    rows = {r.ride_id: r for r in trips.collect()}
    assert sorted(rows) == ["A", "B", "E", "F", "G", "J", "L"]
    assert rows["A"].trip_duration_min == 10.0
    assert rows["B"].station_missing is True and rows["B"].geo_bad is False
    assert rows["B"].member_casual == "member"
    assert rows["J"].geo_bad is None
    assert rows["L"].geo_bad is True
    assert rows["A"].day_of_week == "Mon" and rows["G"].is_weekend is True


def test_span_counts_dropped_rides(golden):
    raw, _, _, _ = golden
    row = trip_span(raw).first()
    assert (row.start_date, row.end_date) == (d("2022-01-14"), d("2022-06-18"))


def test_weather_and_holiday_staging(golden):
    _, _, weather, holidays = golden
    w = {r.weather_hour: r for r in weather.collect()}
    assert len(w) == 6
    assert w[dt.datetime(2022, 1, 17, 8)].temp_c == -4.0
    assert w[dt.datetime(2022, 1, 15, 23)].temp_c is None
    assert [(r.holiday_date, r.holiday_name) for r in holidays.collect()] == [
        (d("2022-01-17"), "King Day")]


def test_hourly_pattern(golden):
    _, trips, _, _ = golden
    got = [tuple(r) for r in hourly_pattern(hourly_trip_counts(trips)).collect()]
    assert got == [(8, "member", False, 2), (10, "casual", True, 1), (15, "member", True, 1),
                   (17, "casual", False, 1), (18, "member", False, 1), (23, "casual", True, 1)]


def test_daily_demand(golden):
    _, trips, weather, holidays = golden
    got = sorted(tuple(r) for r in daily_demand(hourly_trip_counts(trips), weather, holidays).collect())
    assert got == [
        (d("2022-01-15"), "casual", True, 2, 5.0, 0.0, 10.0, False, "mild", "none"),
        (d("2022-01-17"), "casual", False, 1, -3.0, 2.5, 20.0, True, "cold", "heavy"),
        (d("2022-01-17"), "member", False, 3, -3.0, 2.5, 20.0, True, "cold", "heavy"),
        (d("2022-06-18"), "member", True, 1, None, None, None, False, "warm", "heavy"),
    ]


def test_daypart_demand(golden):
    _, trips, weather, _ = golden
    got = sorted(tuple(r) for r in daypart_demand(hourly_trip_counts(trips), weather).collect())
    assert got == [
        (d("2022-01-15"), "casual", True, "morning", 1, 5.0, 0.0, 2.0, "mild", "none"),
        (d("2022-01-15"), "casual", True, "overnight", 1, None, 0.0, 1.0, "warm", "none"),
        (d("2022-01-17"), "casual", False, "afternoon", 1, -2.0, 1.0, -8.0, "cold", "light"),
        (d("2022-01-17"), "member", False, "evening", 1, -3.0, 1.5, -10.0, "cold", "light"),
        (d("2022-01-17"), "member", False, "morning", 2, -4.0, 0.0, -9.0, "cold", "none"),
        (d("2022-06-18"), "member", True, "afternoon", 1, None, None, None, "warm", "heavy"),
    ]


def test_rider_summary_rounds_half_away_from_zero(golden):
    _, trips, _, _ = golden
    got = sorted(tuple(r) for r in rider_summary(trips).collect())
    assert got == [("casual", 3, 513.2, 40.0, 66.7), ("member", 4, 15.3, 15.0, 25.0)]


def test_enrichment_keeps_every_trip(golden):
    _, trips, weather, holidays = golden
    enriched = enrich_trips(trips, weather, holidays)
    assert enriched.count() == trips.count()
    flags = {r.ride_id: (r.is_holiday, r.holiday_name) for r in enriched.collect()}
    assert flags["A"] == (True, "King Day") and flags["L"] == (False, None)
