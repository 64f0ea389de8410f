-- Rides by hour of day, rider type and weekend.
SELECT CAST(hour(started_at) AS INTEGER) AS hour_of_day, member_casual, is_weekend,
       CAST(count(*) AS BIGINT) AS rides
FROM stage_trips
GROUP BY ALL
ORDER BY hour_of_day ASC NULLS LAST, member_casual ASC NULLS LAST, is_weekend ASC NULLS LAST
