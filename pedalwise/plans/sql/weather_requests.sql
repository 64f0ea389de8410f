-- The hourly-weather request covering the trip span.
SELECT 41.88::DOUBLE AS latitude, -87.63::DOUBLE AS longitude,
       strftime(start_date, '%Y-%m-%d') AS start_date, strftime(end_date, '%Y-%m-%d') AS end_date,
       'temperature_2m,precipitation,wind_speed_10m,apparent_temperature' AS variables,
       'America/Chicago' AS timezone, CAST(120 AS INTEGER) AS timeout_s
FROM trip_span
