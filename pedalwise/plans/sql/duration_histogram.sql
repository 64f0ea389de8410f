-- Trips per five-minute duration bin and rider type; 120 minutes and up share one bin.
SELECT member_casual,
       CAST(CASE WHEN trip_duration_min >= 120 THEN 120
                 ELSE 5 * floor(round(trip_duration_min * 60) / 300) END AS INTEGER) AS bucket_start_min,
       CAST(count(*) AS BIGINT) AS trips
FROM stage_trips GROUP BY ALL
