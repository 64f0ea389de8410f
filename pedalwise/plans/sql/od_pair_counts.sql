-- Trips per ordered station pair.
SELECT start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE member_casual = 'member') AS BIGINT) AS member_trips,
       avg(trip_duration_min) AS avg_duration_min
FROM stage_trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
