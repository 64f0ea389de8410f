-- Monthly rides, mean minutes and total hours by rider and bike type.
SELECT date_trunc('month', trip_date)::DATE AS month, member_casual, rideable_type,
       CAST(count(*) AS BIGINT) AS rides, avg(trip_duration_min) AS avg_duration_min,
       sum(trip_duration_min) / 60 AS total_hours
FROM stage_trips GROUP BY ALL
