-- Daily rides with the trailing seven-calendar-day total and mean.
SELECT trip_date, member_casual, rides, rides_7d, rides_7d / 7.0 AS avg_7d
FROM (
    SELECT trip_date, member_casual, rides,
           CAST(sum(rides) OVER (PARTITION BY member_casual ORDER BY trip_date
                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rides_7d
    FROM (SELECT trip_date, member_casual, CAST(count(*) AS BIGINT) AS rides
          FROM stage_trips GROUP BY ALL)
)
