"""DuckDB statements of what some queries return, used to test them.

Each ``sql/<name>.sql`` file states one result in plain SQL over the raw
tables (or over earlier results named like the datasets). ``reference_sql``
prefixes the statements a result depends on as common table expressions,
giving one query over ``raw_trips``, ``raw_weather``, ``raw_holidays`` and the
datasets that ``stored_inputs`` names.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Which earlier results each statement reads.
DEPENDS_ON = {
    "typed_trips": (),
    "dedupe_trips": ("typed_trips",),
    "stage_trips": ("dedupe_trips",),
    "typed_weather": (),
    "stage_weather": ("typed_weather",),
    "stage_holidays": (),
    "hourly_pattern": ("stage_trips",),
    "rider_summary": ("stage_trips",),
    "monthly_rides": ("stage_trips",),
    "od_pair_counts": ("stage_trips",),
    "duration_histogram": ("stage_trips",),
    "duration_percentiles": ("stage_trips",),
    "cleaning_funnel": ("typed_trips",),
    "station_daily_departures": ("stage_trips",),
    "round_trips_by_station": ("stage_trips",),
    "geo_bad_by_station": ("stage_trips",),
    "station_missing_daily": ("stage_trips",),
    "member_share_daily": ("stage_trips",),
    "rideable_type_mix": ("stage_trips",),
    "rider_type_spellings": (),
    "file_load_summary": ("typed_trips",),
    "late_trip_arrivals": ("typed_trips",),
    "raw_row_counts": (),
    "weekly_rides": ("stage_trips",),
    "electric_dockless_share": ("stage_trips",),
    "daily_weather_summary": ("stage_weather",),
    "trips_without_weather": ("stage_trips", "stage_weather"),
    "weather_coverage_gaps": ("typed_trips", "stage_trips", "stage_weather"),
    "station_hourly_net_flow": ("stage_trips",),
    "top_start_stations": ("stage_trips",),
    "top_od_pairs": ("stage_trips",),
    "rolling_7day_rides": ("stage_trips",),
    "day_over_day_change": ("stage_trips",),
    "weather_reingest_changes": ("typed_weather", "stage_weather"),
    "holiday_effect": ("stage_trips", "stage_holidays"),
    "weekday_hour_profile": ("stage_trips",),
    "peak_hour_per_day": ("stage_trips",),
    "rides_by_weather_bucket": ("daily_demand",),
    "daypart_weather_sensitivity": ("daypart_demand",),
    "rain_vs_dry_hours": ("enrich_trips",),
    "hourly_temperature_response": ("enrich_trips",),
    "temperature_duration_effect": ("enrich_trips",),
    "duplicate_ride_report": ("typed_trips",),
    "timestamp_format_profile": ("typed_trips",),
    "station_name_conflicts": ("stage_trips",),
    "trip_span": ("typed_trips",),
    "weather_requests": ("typed_trips", "trip_span"),
    "holiday_requests": ("typed_trips", "trip_span"),
    "export_holidays_csv": ("stage_holidays",),
    "trips_within_period": ("stage_trips",),
    "trip_distance_stats": ("stage_trips",),
    "speed_outliers": ("stage_trips",),
    "station_daily_inventory": ("stage_trips",),
    "hourly_duration_profile": ("stage_trips",),
    "rejected_trips": ("typed_trips",),
    "station_catalog": ("stage_trips",),
    "quality_report": ("stage_trips", "stage_weather", "stage_holidays", "enrich_trips",
                       "daily_demand", "daypart_demand", "rider_summary"),
}

# Datasets that some statements read as stored tables.
STORED = ("enrich_trips", "daily_demand", "daypart_demand")

# Results stated by another result's statement.
SAME_AS = {"transform_and_test": "quality_report"}

# Results that have a reference statement (helper statements excluded).
REFERENCE_QUERIES = tuple(n for n in DEPENDS_ON if n not in ("typed_trips", "typed_weather")) \
    + tuple(SAME_AS)


def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON[name]:
        if dep not in seen and dep not in STORED:
            _closure(dep, seen)
            seen.append(dep)
    return seen


def stored_inputs(name: str) -> tuple[str, ...]:
    """Stored datasets that must be present for ``reference_sql(name)``."""
    return tuple(d for d in DEPENDS_ON[SAME_AS.get(name, name)] if d in STORED)


def reference_sql(name: str) -> str:
    """A self-contained DuckDB query for result ``name``."""
    name = SAME_AS.get(name, name)
    deps = _closure(name, [])
    body = f"SELECT * FROM (\n{_text(name)}\n) AS result"
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"
