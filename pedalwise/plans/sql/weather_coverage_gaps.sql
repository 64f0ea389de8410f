-- Whole hours of the trip span without a staged weather reading.
WITH span AS (
    SELECT CAST(min(t_started_at) AS DATE) AS lo, CAST(max(t_started_at) AS DATE) AS hi
    FROM typed_trips
),
grid AS (
    SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 23 HOUR,
                                  INTERVAL 1 HOUR)) AS missing_hour
    FROM span
),
per_hour AS (SELECT trip_hour, count(*) AS n FROM stage_trips GROUP BY trip_hour)
SELECT g.missing_hour, CAST(coalesce(p.n, 0) AS BIGINT) AS trips_in_hour
FROM grid g
LEFT JOIN per_hour p ON p.trip_hour = g.missing_hour
WHERE g.missing_hour NOT IN (SELECT weather_hour FROM stage_weather)
