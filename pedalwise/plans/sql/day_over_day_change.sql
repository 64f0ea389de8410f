-- Daily rides against the previous calendar day.
WITH d AS (SELECT trip_date, member_casual, CAST(count(*) AS BIGINT) AS rides
           FROM stage_trips GROUP BY ALL)
SELECT a.trip_date, a.member_casual, a.rides, CAST(coalesce(b.rides, 0) AS BIGINT) AS prev_rides,
       CAST(a.rides - coalesce(b.rides, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(b.rides, 0) <> 0 THEN 100.0::DOUBLE * (a.rides - b.rides) / b.rides END
           AS pct_change
FROM d a
LEFT JOIN d b ON b.trip_date = a.trip_date - 1 AND b.member_casual IS NOT DISTINCT FROM a.member_casual
