-- Cleaned trips with duration, quality flags and calendar columns.
SELECT d.*,
       date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) / 60.0
           AS trip_duration_min,
       start_station_name IS NULL AS station_missing,
       NOT (start_lat BETWEEN 41.6 AND 42.1 AND start_lng BETWEEN -88.0 AND -87.4) AS geo_bad,
       CAST(started_at AS DATE) AS trip_date,
       date_trunc('hour', started_at) AS trip_hour,
       strftime(started_at, '%a') AS day_of_week,
       isodow(started_at) >= 6 AS is_weekend
FROM dedupe_trips d
WHERE started_at IS NOT NULL
  AND ended_at IS NOT NULL
  AND ended_at > started_at
  AND date_diff('hour', date_trunc('hour', started_at), date_trunc('hour', ended_at)) <= 24
  AND NOT (date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) < 60
           AND start_station_id = end_station_id
           AND start_station_id IS NOT NULL)
