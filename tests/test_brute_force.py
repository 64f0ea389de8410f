"""Whole-table checks against independent pure-Python implementations."""

from __future__ import annotations

import json

import numpy as np
import pytest

from pedalwise.plans import network, pipeline, staging
from pedalwise.sources import context
from pedalwise.sources.tables import new_work_dir, read_table

FIELDS = 13


def split_csv_line(line: str) -> list[tuple[str, bool]] | None:
    """Fields of one CSV line as (text, was_quoted), or None if malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append(("".join(buf), True))
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append((line[i:j], False))
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("", False))
            return fields


def expected_rows(lines: list[tuple[str, int, str]]) -> list[tuple]:
    out = []
    for name, line_no, line in lines:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        fields = split_csv_line(text)
        if fields is None or len(fields) != FIELDS:
            continue
        values = [v if quoted else (None if v in ("", "\\N") else v) for v, quoted in fields]
        out.append(tuple(values) + (name, line_no))
    return sorted(out, key=str)


def _weather_rows(payloads) -> list[tuple]:
    good = []
    for r in payloads:
        if r.status_code != 200:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("hourly"), dict):
            good.append((r.requested_at, body["hourly"]))
    when, hourly = max(good, key=lambda g: g[0])
    arrays = [hourly.get(k) or [] for k in context.WEATHER_ARRAYS]
    text = (lambda v: None if v is None else (v if isinstance(v, str) else json.dumps(v)))
    return sorted([tuple(text(a[i]) for a in arrays) + (when,)
                   for i in range(min(len(a) for a in arrays))], key=str)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_weather_ingestion_matches_json_replay(spark, request, folder):
    payloads = read_table(spark, request.getfixturevalue(folder), "weather_payloads")
    got = sorted(map(tuple, context.latest_good_weather(payloads).collect()), key=str)
    assert got == _weather_rows(payloads.collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_holiday_ingestion_matches_json_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    span = context.trip_span(read_table(spark, d, "raw_trips")).first()
    lo, hi = span.start_date.isoformat(), span.end_date.isoformat()
    best = {}
    for r in read_table(spark, d, "holiday_payloads").collect():
        if r.status_code != 200 or r.country != "US":
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, list) and (r.year not in best or r.requested_at > best[r.year][0]):
            best[r.year] = (r.requested_at, body)
    years = range(span.start_date.year, span.end_date.year + 1)
    out = context.holidays_for_span(read_table(spark, d, "holiday_payloads"),
                                    context.trip_span(read_table(spark, d, "raw_trips")))
    if any(y not in best for y in years):
        with pytest.raises(Exception, match="no good holiday payload"):
            out.collect()
        return
    want = sorted((e.get("date"), e.get("name")) for y in years for e in best[y][1]
                  if e.get("date") is not None and lo <= e["date"] <= hi)
    assert sorted(map(tuple, out.collect())) == want


def test_quality_report_matches_pandas(spark, odd_dir):
    raw = [read_table(spark, odd_dir, t) for t in ("raw_trips", "raw_weather", "raw_holidays")]
    warehouse = new_work_dir(spark, "test-report")
    report = {(r.dataset, r.column_name, r.check_name): r.failures
              for r in pipeline.transform_and_test(*raw, warehouse).collect()}
    for check in pipeline.DECLARED_CHECKS:
        col = spark.table(check.dataset).select(check.column).toPandas()[
            check.column]
        if check.kind == "not_null":
            want = int(col.isna().sum())
        elif check.kind == "unique":
            counts = col.dropna().value_counts()
            want = int((counts > 1).sum())
        else:
            want = int(col.dropna()[~col.dropna().isin(check.values)].nunique())
        assert report[(check.dataset, check.column, check.kind)] == want, check


def test_components_match_union_find(spark, small_dir):
    trips = staging.stage_trips_job(spark, small_dir)
    got = {r.station_id: (r.component_id, r.component_size)
           for r in network.station_components(trips).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = trips.select("start_station_id", "end_station_id").collect()
    for a, b in rows:
        for x in (a, b):
            if x is not None:
                parent.setdefault(x, x)
    for a, b in rows:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    assert got == want


def test_pagerank_matches_linear_solve_on_trips(spark, small_dir):
    trips = staging.stage_trips_job(spark, small_dir)
    got = {r.station_id: r.pagerank for r in network.station_pagerank(trips).collect()}
    rows = trips.filter("start_station_id is not null and end_station_id is not null") \
        .groupBy("start_station_id", "end_station_id").count().collect()
    ids = sorted({r[0] for r in rows} | {r[1] for r in rows})
    ix = {k: i for i, k in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in rows:
        w[ix[a], ix[b]] += c
    p = np.zeros((n, n))
    for i in range(n):
        p[:, i] = w[i] / w[i].sum() if w[i].sum() > 0 else 1.0 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    want /= want.sum()
    assert set(got) == set(ids)
    assert max(abs(got[k] - want[ix[k]]) / want[ix[k]] for k in ids) < 1e-6
