"""Reports checked against brute-force pandas versions on the staged rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from pedalwise.plans import approx, marts, raw_profiles, reports, staging, stations
from pedalwise.plans import weather_reports as wr
from pedalwise.sources.tables import read_table


@pytest.fixture(scope="module")
def staged(spark, odd_dir):
    trips = staging.stage_trips(read_table(spark, odd_dir, "raw_trips")).cache()
    return trips, trips.toPandas()


def as_set(df):
    return {tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in r)
            for r in df.collect()}


def test_peak_hour_earliest_on_tie(staged):
    trips, pdf = staged
    got = {(r.trip_date, r.member_casual): (r.day_rides, r.peak_hour, r.peak_rides)
           for r in reports.peak_hour_per_day(trips).collect()}
    pdf = pdf.assign(hour=pdf.started_at.dt.hour)
    for (d, mc), g in pdf.groupby(["trip_date", "member_casual"], dropna=False):
        counts = g.groupby("hour").size()
        best = counts[counts == counts.max()].index.min()
        key = (d, None if mc is None or (isinstance(mc, float) and np.isnan(mc)) else mc)
        assert got[key] == (len(g), best, counts.max())


def test_rolling_and_day_over_day_use_calendar_days(staged):
    trips, pdf = staged
    grouped = pdf.groupby(["member_casual", "trip_date"], dropna=False).size()
    daily = {(None if isinstance(mc, float) else mc, d): n for (mc, d), n in grouped.items()}
    roll = {(r.trip_date, r.member_casual): r.rides_7d for r in reports.rolling_7day_rides(trips).collect()}
    dod = {(r.trip_date, r.member_casual): r.prev_rides for r in reports.day_over_day_change(trips).collect()}
    for (mc, d) in daily:
        window = sum(daily.get((mc, d - dt.timedelta(days=k)), 0) for k in range(7))
        assert roll[(d, mc)] == window
        assert dod[(d, mc)] == daily.get((mc, d - dt.timedelta(days=1)), 0)


def test_weekday_days_count_calendar_dates(staged):
    trips, pdf = staged
    lo, hi = pdf.trip_date.min(), pdf.trip_date.max()
    dates = pd.date_range(lo, hi)
    per_day = dates.strftime("%a").value_counts().to_dict()
    for r in reports.weekday_hour_profile(trips).collect():
        assert r.days == per_day[r.day_of_week]


def test_top_start_stations_rank_ties_by_id(staged):
    trips, pdf = staged
    got = as_set(stations.top_start_stations(trips))
    t = pdf[pdf.start_station_id.notna() & pdf.member_casual.isin(["member", "casual"])].copy()
    t["month"] = t.trip_date.map(lambda d: d.replace(day=1))
    want = set()
    for (m, mc), g in t.groupby(["month", "member_casual"]):
        c = g.groupby("start_station_id").size().reset_index(name="n")
        c = c.sort_values(["n", "start_station_id"], ascending=[False, True]).head(10)
        for rank, (sid, n) in enumerate(zip(c.start_station_id, c.n), start=1):
            want.add((m, mc, rank, sid, n))
    assert got == want


def test_station_catalog_usual_name_and_medians(staged):
    trips, pdf = staged
    got = {r.station_id: r for r in stations.station_catalog(trips).collect()}
    names = pd.concat([
        pdf[["start_station_id", "start_station_name"]].set_axis(["id", "name"], axis=1),
        pdf[["end_station_id", "end_station_name"]].set_axis(["id", "name"], axis=1)])
    names = names[names.id.notna() & names.name.notna() & (names.name != "")]
    for sid, g in names.groupby("id"):
        c = g.groupby("name").size().reset_index(name="n").sort_values(
            ["n", "name"], ascending=[False, True])
        assert got[sid].station_name == c.name.iloc[0]
        assert got[sid].name_variants == len(c)
    for sid, g in pdf[pdf.start_station_id.notna()].groupby("start_station_id"):
        lat = g.start_lat.dropna()
        if len(lat):
            assert got[sid].lat == pytest.approx(float(np.median(lat)), rel=1e-12)


def test_duration_and_distance_medians(staged):
    trips, pdf = staged
    got = {r.member_casual: r for r in reports.trip_distance_stats(trips).collect()}
    t = pdf.dropna(subset=["start_lat", "start_lng", "end_lat", "end_lng"])
    lat1, lat2 = np.radians(t.start_lat), np.radians(t.end_lat)
    dlat, dlng = lat2 - lat1, np.radians(t.end_lng) - np.radians(t.start_lng)
    a = np.sin(dlat / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin(dlng / 2) ** 2
    t = t.assign(km=2 * 6371.0088 * np.arcsin(np.sqrt(a)))
    for mc, g in t.groupby("member_casual"):
        assert got[mc].trips_with_coords == len(g)
        assert got[mc].median_km == pytest.approx(float(np.median(g.km)), rel=1e-9)
        assert got[mc].total_km == pytest.approx(float(g.km.sum()), rel=1e-9)


def test_approx_results_within_bounds(staged):
    trips, pdf = staged
    for r in approx.approx_duration_quantiles(trips).collect():
        v = np.sort(pdf[pdf.member_casual == r.member_casual].trip_duration_min.to_numpy())
        n = len(v)
        for q, x in ((0.5, r.p50_min), (0.9, r.p90_min), (0.99, r.p99_min)):
            lo = np.searchsorted(v, x, "left") + 1
            hi = np.searchsorted(v, x, "right")
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n
    exact = pdf[pdf.start_station_id.notna()].groupby("trip_date").start_station_id.nunique()
    for r in approx.approx_distinct_stations_daily(trips).collect():
        assert abs(r.approx_start_stations - exact[r.trip_date]) <= 0.05 * exact[r.trip_date]
    share = pdf[pdf.start_station_id.notna()].start_station_id.value_counts(normalize=True) * 100
    got = {r.start_station_id: r.est_share_pct for r in approx.approx_top_start_stations(trips).collect()}
    assert set(share[share >= 1.0].index) <= set(got)
    assert all(share[s] >= 0.9 for s in got)


def test_weather_hour_reports_partition_the_trips(spark, odd_dir, staged):
    trips, pdf = staged
    weather = staging.stage_weather(read_table(spark, odd_dir, "raw_weather"))
    counts = marts.hourly_trip_counts(trips)
    for df in (wr.rain_vs_dry_hours(counts, weather), wr.hourly_temperature_response(counts, weather)):
        assert sum(r.rides for r in df.collect()) == len(pdf)
    unmatched = sum(r.unmatched_rides for r in wr.trips_without_weather(counts, weather).collect())
    hours = {r.weather_hour for r in weather.collect()}
    assert unmatched == int((~pdf.trip_hour.isin(list(hours))).sum())


def test_raw_profiles_count_every_row(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_trips")
    n = raw.count()
    assert sum(r.rows for r in raw_profiles.rider_type_spellings(raw).collect()) == n
    assert sum(r.rows for r in raw_profiles.file_load_summary(raw).collect()) == n
    forms = raw_profiles.timestamp_format_profile(raw).collect()
    assert sum(r.rows for r in forms if r.column_name == "started_at") == n


def test_station_daily_inventory_running_total(staged):
    trips, pdf = staged
    dep = pdf[pdf.start_station_id.notna()].groupby(["start_station_id", "trip_date"]).size()
    ends = pdf[pdf.end_station_id.notna()].assign(d=lambda x: x.ended_at.dt.date)
    arr = ends.groupby(["end_station_id", "d"]).size()
    got = {(r.station_id, r.date): r for r in stations.station_daily_inventory(trips).collect()}
    keys = {(s, d) for s, d in dep.index} | {(s, d) for s, d in arr.index}
    assert set(got) == keys
    running = {}
    for s, d in sorted(keys):
        net = arr.get((s, d), 0) - dep.get((s, d), 0)
        running[s] = running.get(s, 0) + net
        r = got[(s, d)]
        assert (r.departures, r.arrivals, r.net_flow, r.cumulative_net_flow) == (
            dep.get((s, d), 0), arr.get((s, d), 0), net, running[s])


def test_hourly_duration_profile_medians(staged):
    trips, pdf = staged
    got = {(r.hour_of_day, r.member_casual): r for r in reports.hourly_duration_profile(trips).collect()}
    t = pdf[pdf.member_casual.notna()].assign(h=lambda x: x.started_at.dt.hour)
    for (h, mc), g in t.groupby(["h", "member_casual"]):
        r = got[(h, mc)]
        assert r.rides == len(g)
        assert r.median_duration_min == pytest.approx(float(np.median(g.trip_duration_min)), rel=1e-9)
        assert r.avg_duration_min == pytest.approx(float(g.trip_duration_min.mean()), rel=1e-9)


def test_weather_demand_fit_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    days = pd.date_range("2025-01-01", periods=40).date
    rows = []
    for i, d in enumerate(days):
        temp, rain = float(rng.normal(10, 5)), float(abs(rng.normal(1, 1)))
        for mc in ("member", "casual"):
            rides = int(100 + 3 * temp - 7 * rain + rng.normal(0, 4)) + (5 if mc == "casual" else 0)
            rows.append((d, mc, rides, temp, rain))
    rows.append((days[0], "subscriber", 9, 1.0, 1.0))
    daily = spark.createDataFrame(rows, "trip_date date, member_casual string, rides long, "
                                        "avg_temp_c double, total_precip_mm double")
    got = {r.member_casual: r for r in wr.weather_demand_fit(daily).collect()}
    assert set(got) == {"member", "casual"}
    for mc in ("member", "casual"):
        sub = [r for r in rows if r[1] == mc]
        x = np.array([[1.0, r[3], r[4]] for r in sub])
        y = np.array([float(r[2]) for r in sub])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ coef
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        r = got[mc]
        assert r.days == 40
        assert [r.intercept, r.temp_coef, r.precip_coef, r.r_squared] == pytest.approx(
            [coef[0], coef[1], coef[2], r2], rel=1e-9)
    two = daily.filter("trip_date <= date'2025-01-02'")
    for r in wr.weather_demand_fit(two).collect():
        assert r.days == 2 and r.intercept is None and r.r_squared is None


def test_route_travel_time_interpolates(staged):
    trips, pdf = staged
    got = {(r.start_station_id, r.end_station_id): (r.trips, r.median_min, r.p90_min)
           for r in reports.route_travel_time(trips).collect()}
    pairs = pdf.dropna(subset=["start_station_id", "end_station_id"]).groupby(["start_station_id", "end_station_id"])
    assert len(got) == pairs.ngroups
    for pair, minutes in pairs.trip_duration_min:
        assert got[pair] == pytest.approx((len(minutes), minutes.quantile(0.5), minutes.quantile(0.9)))


def test_fleet_in_use_counts_trips_minute_by_minute(spark):
    at = dt.datetime(2025, 3, 9, 1, 30)
    spans = [(0, 30), (10, 100), (30, 45), (30, 31), (-1440, 20)]
    rows = [("classic_bike", at + dt.timedelta(minutes=a), at + dt.timedelta(minutes=b)) for a, b in spans]
    trips = spark.createDataFrame([*rows, (None, at, at + dt.timedelta(seconds=9))],
                                  "rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz")
    got = {(r.hour, r.rideable_type): (r.peak_in_use, r.mean_in_use)
           for r in reports.fleet_in_use_hourly(trips).collect()}
    busy = {}
    for m in range(-1440, 100):
        moment = at + dt.timedelta(minutes=m)
        busy.setdefault(moment.replace(minute=0), []).append(sum(a <= m < b for a, b in spans))
    want = {(h, "classic_bike"): (max(n), pytest.approx(sum(n) / 60)) for h, n in busy.items() if any(n)}
    assert got == {**want, (at.replace(minute=0), None): (1, pytest.approx(9 / 3600))}
