-- Rides, mean and median minutes per start hour and rider type.
SELECT CAST(hour(started_at) AS INTEGER) AS hour_of_day, member_casual,
       CAST(count(*) AS BIGINT) AS rides, avg(trip_duration_min) AS avg_duration_min,
       quantile_cont(trip_duration_min, 0.5) AS median_duration_min
FROM stage_trips GROUP BY ALL
