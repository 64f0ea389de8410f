-- Interpolated trip-length percentiles by rider and bike type.
SELECT member_casual, rideable_type, CAST(count(*) AS BIGINT) AS trips,
       quantile_cont(trip_duration_min, 0.10) AS p10_min,
       quantile_cont(trip_duration_min, 0.25) AS p25_min,
       quantile_cont(trip_duration_min, 0.50) AS p50_min,
       quantile_cont(trip_duration_min, 0.75) AS p75_min,
       quantile_cont(trip_duration_min, 0.90) AS p90_min
FROM stage_trips GROUP BY ALL
