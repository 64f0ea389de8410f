"""Restated counts, rebalancing, dock use, dockless ends, anomalies and
repeated files, each checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalwise.functions.labels import DAYPARTS, OVERNIGHT
from pedalwise.plans import marts, raw_profiles, staging, stations
from pedalwise.plans import weather_reports as wr
from pedalwise.sources import context
from pedalwise.sources.tables import read_table


@pytest.fixture(scope="module")
def trips(spark, odd_dir):
    return staging.stage_trips(read_table(spark, odd_dir, "raw_trips")).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rebalancing_moves_pair_bikes_in_order(trips):
    flow = stations.station_hourly_net_flow(trips)
    net = defaultdict(Counter)
    for station, hour, _, _, n in rows(flow):
        net[hour.date()][station] += n
    expected = Counter()
    for day, by_station in net.items():
        surplus = [s for s in sorted(by_station) for _ in range(by_station[s])]
        missing = [s for s in sorted(by_station) for _ in range(-by_station[s])]
        expected.update((day, a, b) for a, b in zip_longest(surplus, missing))
    got = rows(stations.station_rebalancing_moves(flow))
    assert {r[:3]: r[3] for r in got} == dict(expected) and len(got) == len(expected)


def test_dock_use_follows_the_days_balance(spark, odd_dir, trips):
    capacity = read_table(spark, odd_dir, "station_capacity")
    records = [r for r in capacity.collect() if None not in (r.station_id, r.valid_from, r.docks)]
    moves = defaultdict(list)
    for r in trips.collect():
        for station, at, n in ((r.start_station_id, r.started_at, -1), (r.end_station_id, r.ended_at, 1)):
            if station is not None:
                moves[station, at.date()].append((at, n))
    got = {(r.station_id, r.date): r for r in stations.station_dock_utilisation(trips, capacity).collect()}
    assert got.keys() == moves.keys()
    for (station, day), changes in moves.items():
        r, per_moment = got[station, day], Counter()
        for at, n in changes:
            per_moment[at] += n
        balance = np.cumsum([0] + [per_moment[at] for at in sorted(per_moment)])
        midnight = dt.datetime.combine(day, dt.time())
        valid = [(x.valid_from.replace(tzinfo=None), x.record_id, x.docks) for x in records
                 if x.station_id == station and x.valid_from.replace(tzinfo=None) <= midnight]
        docks = max(valid)[2] if valid else None
        swing = balance.max() - balance.min()
        assert (r.departures + r.arrivals, r.docks, r.swing) == (len(changes), docks, swing)
        assert r.turnover == (len(changes) / docks if docks else None)
        assert r.overrun == (None if docks is None else bool(swing > docks))


def test_dockless_ends_get_the_nearest_station(trips):
    catalog = stations.station_catalog(trips).cache()
    known = [r for r in catalog.collect() if r.lat is not None and r.lng is not None]

    def km(lat, lng, s):
        p, q = math.radians(lat), math.radians(s.lat)
        a = (math.sin((q - p) / 2) ** 2
             + math.cos(p) * math.cos(q) * math.sin((math.radians(s.lng) - math.radians(lng)) / 2) ** 2)
        return 2 * 6371.0088 * math.asin(math.sqrt(a))

    got = {(r.ride_id, r.side): r for r in stations.dockless_nearest_station(trips, catalog).collect()}
    ends = {(r.ride_id, side): (r[f"{side}_lat"], r[f"{side}_lng"]) for r in trips.collect()
            for side in ("start", "end") if r[f"{side}_station_id"] is None}
    assert got.keys() == ends.keys() and ends
    by_id = {s.station_id: s for s in known}
    for key, (lat, lng) in ends.items():
        if lat is None or lng is None:
            assert got[key].station_id is None and got[key].distance_km is None
            continue
        best = min(km(lat, lng, s) for s in known)
        assert got[key].distance_km == pytest.approx(best, abs=1e-6)
        assert km(lat, lng, by_id[got[key].station_id]) == pytest.approx(best, abs=1e-6)
    nowhere = stations.dockless_nearest_station(trips, catalog.limit(0))
    assert nowhere.filter("station_id is not null").count() == 0 and nowhere.count() == len(ends)


def test_anomalies_measure_distance_from_the_fit(spark, small_dir):
    staged, weather, holidays = marts.staged_inputs(spark, small_dir)
    daily = marts.daily_demand(marts.hourly_trip_counts(staged), weather, holidays).cache()
    got = {(r.trip_date, r.member_casual): r for r in wr.demand_anomalies(daily, weather).collect()}
    days = daily.collect()
    first, last = min(r.trip_date for r in days), max(r.trip_date for r in days)
    assert len(got) == 2 * ((last - first).days + 1)
    for rider in ("member", "casual"):
        used = [r for r in days if r.member_casual == rider and None not in (r.avg_temp_c, r.total_precip_mm)]
        x = np.array([[1, r.avg_temp_c, r.total_precip_mm] for r in used])
        y = np.array([r.rides for r in used], float)
        coef = np.linalg.lstsq(x, y, rcond=None)[0]
        sd = math.sqrt(((y - x @ coef) ** 2).sum() / (len(y) - 3))
        for r, fitted in zip(used, x @ coef):
            g = got[r.trip_date, rider]
            assert (g.rides, g.is_anomaly) == (r.rides, bool(abs(r.rides - fitted) > 3 * sd))
            assert (g.predicted_rides, g.residual_sd) == pytest.approx((fitted, sd), rel=1e-6)


def test_anomalies_check_dates_without_rides(spark):
    day = dt.date(2025, 3, 1)
    daily = spark.createDataFrame(
        [(day + dt.timedelta(days=i), "member", 10 + i * i, float(i), float(i % 2)) for i in (0, 1, 2, 3, 5)],
        "trip_date date, member_casual string, rides long, avg_temp_c double, total_precip_mm double")
    weather = spark.createDataFrame(
        [(dt.datetime(2025, 3, 5, 7), 4.0, 0.0, 1.0, 1.0)],
        "weather_hour timestamp_ntz, temp_c double, precip_mm double, wind_kmh double, feels_like_c double")
    got = {(r.trip_date.day, r.member_casual): r for r in wr.demand_anomalies(daily, weather).collect()}
    assert len(got) == 12
    assert got[5, "member"].rides == 0 and got[5, "member"].predicted_rides is not None
    assert got[5, "casual"].rides == 0 and got[5, "casual"].predicted_rides is None
    assert got[5, "casual"].is_anomaly is None


def test_repeated_files_name_the_first_delivery(spark):
    line = ",".join("abcdefghijklm")
    files = {  # file name: (day of arrival, lines)
        "b": (2, ["head", line, line + "\r"]), "a": (3, ["head\r", line, line]), "c": (2, ["head", line, line]),
        "longer": (1, ["head", line, line, line]), "swapped": (1, [line, "head", line]),
        "no rows": (1, ["head", "x"]), "no rows again": (2, ["head", "x"]),
    }
    lines = spark.createDataFrame(
        [(name, dt.datetime(2025, 1, day), i, text) for name, (day, texts) in files.items()
         for i, text in enumerate(texts, 1)],
        "file_name string, landed_at timestamp_ntz, line_no long, line string")
    assert sorted(rows(raw_profiles.repeated_file_deliveries(lines))) == [
        ("a", dt.datetime(2025, 1, 3), "b", 2), ("c", dt.datetime(2025, 1, 2), "b", 2)]


def test_recalled_files_equal_staging_without_them(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_trips").cache()
    # A second delivery made up for the test: half of one file's rides again,
    # with a later start, or an end that makes the earlier copy invalid.
    again = raw.filter("crc32(ride_id) % 2 = 0").withColumns({
        "source_file": F.lit("again.csv"), "member_casual": F.lit("casual"),
        "ended_at": F.when(F.expr("crc32(ride_id) % 3 = 0"), F.col("started_at")).otherwise(F.col("ended_at")),
        "start_station_id": F.when(F.expr("crc32(ride_id) % 3 = 0"), F.lit("1")).otherwise(F.col("start_station_id"))})
    raw = raw.union(again.select(raw.columns)).cache()

    def staged(rows_of):
        return {r.ride_id: r for r in staging.stage_trips(rows_of).collect()}

    now, expected = staged(raw), set()
    files = [r[0] for r in raw.select("source_file").distinct().collect()]
    for name in files:
        then = staged(raw.filter(~F.col("source_file").eqNullSafe(F.lit(name))))
        days, later = (Counter(r.trip_date for r in s.values()) for s in (now, then))
        expected.add((name, len(now.keys() - then.keys()), len(then.keys() - now.keys()),
                      sum(now[i] != then[i] for i in now.keys() & then.keys()),
                      sum(days[d] != later[d] for d in days.keys() | later.keys())))
    got = rows(raw_profiles.trip_file_recall(raw))
    assert set(got) == expected and len(got) == len(files)
    assert all(any(r[i] for r in got) for i in range(1, 5))


def test_rain_is_compared_with_dry_hours_of_its_kind(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_trips")
    staged, weather, _ = marts.staged_inputs(spark, small_dir)
    counts = marts.hourly_trip_counts(staged).cache()
    span = context.trip_span(raw)
    first, last = span.first()
    rides = {(r.trip_hour, r.member_casual): r.rides for r in counts.collect()}
    wet, dry = [], defaultdict(list)
    for r in weather.collect():
        h = r.weather_hour
        if r.precip_mm is None or h.minute or h.second or not first <= h.date() <= last:
            continue
        kind = (h.year, h.month, h.hour, h.weekday() >= 5)
        if r.precip_mm > 0:
            wet.append((h, kind))
        elif r.precip_mm == 0:
            dry[kind].append(h)
    expected = defaultdict(lambda: [0, 0, 0, 0.0])
    for h, kind in wet:
        part = next((name for name, lo, hi in DAYPARTS if lo <= h.hour <= hi), OVERNIGHT)
        for rider in ("member", "casual"):
            out = expected[part, rider]
            if kind not in dry:
                out[1] += 1
                continue
            out[0] += 1
            out[2] += rides.get((h, rider), 0)
            out[3] += sum(rides.get((d, rider), 0) for d in dry[kind]) / len(dry[kind])
    got = {r[:2]: r[2:] for r in rows(wr.matched_rain_effect(span, counts, weather))}
    assert got.keys() == expected.keys() and got
    for key, (hours, alone, ridden, usual) in expected.items():
        change = 100 * (ridden - usual) / usual if usual else None
        assert got[key] == (hours, alone, ridden, pytest.approx(usual), pytest.approx(change))
