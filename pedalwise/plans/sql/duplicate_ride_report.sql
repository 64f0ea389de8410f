-- Ride ids with two or more raw rows.
SELECT ride_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (ride_id, rideable_type, started_at, ended_at, start_station_name,
                            start_station_id, end_station_name, end_station_id, start_lat,
                            start_lng, end_lat, end_lng, member_casual)) AS BIGINT) AS distinct_versions,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       min(t_started_at) AS first_start, max(t_started_at) AS last_start
FROM typed_trips WHERE ride_id IS NOT NULL
GROUP BY ride_id HAVING count(*) >= 2
