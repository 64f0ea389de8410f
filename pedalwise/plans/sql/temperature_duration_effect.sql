-- Trip length by the start hour's temperature class and rider type.
SELECT CASE WHEN temp_c IS NULL THEN 'unknown' WHEN temp_c < 5 THEN 'cold'
            WHEN temp_c < 18 THEN 'mild' ELSE 'warm' END AS temp_bucket,
       member_casual, CAST(count(*) AS BIGINT) AS rides, avg(trip_duration_min) AS avg_duration_min,
       quantile_cont(trip_duration_min, 0.5) AS median_duration_min
FROM enrich_trips GROUP BY ALL
