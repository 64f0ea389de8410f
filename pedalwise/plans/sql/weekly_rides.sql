-- Rides per ISO week (Monday start) and rider type, with active days.
SELECT CAST(date_trunc('week', trip_date) AS DATE) AS week_start, member_casual,
       CAST(count(*) AS BIGINT) AS rides, CAST(count(DISTINCT trip_date) AS BIGINT) AS active_days
FROM stage_trips GROUP BY ALL
