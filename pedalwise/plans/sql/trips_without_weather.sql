-- Per date, staged trips whose start hour has no staged weather row.
SELECT trip_date, rides, unmatched_rides, 100.0::DOUBLE * unmatched_rides / rides AS unmatched_pct
FROM (
    SELECT t.trip_date, CAST(count(*) AS BIGINT) AS rides,
           CAST(count(*) FILTER (WHERE w.weather_hour IS NULL) AS BIGINT) AS unmatched_rides
    FROM stage_trips t LEFT JOIN stage_weather w ON t.trip_hour = w.weather_hour
    GROUP BY t.trip_date
)
