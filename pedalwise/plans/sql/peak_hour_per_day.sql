-- Busiest start hour per date and rider type, earliest on a tie.
WITH h AS (SELECT trip_date, member_casual, hour(started_at) AS hr, count(*) AS n
           FROM stage_trips GROUP BY ALL)
SELECT trip_date, member_casual, CAST(day_rides AS BIGINT) AS day_rides,
       CAST(hr AS INTEGER) AS peak_hour, CAST(n AS BIGINT) AS peak_rides
FROM (SELECT *, sum(n) OVER (PARTITION BY trip_date, member_casual) AS day_rides,
             row_number() OVER (PARTITION BY trip_date, member_casual ORDER BY n DESC, hr) AS rn
      FROM h)
WHERE rn = 1
