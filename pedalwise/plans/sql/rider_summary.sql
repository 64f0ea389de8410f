-- Per rider type: rides, mean and median minutes, weekend share, rounded
-- to one decimal with halves away from zero (exact integer arithmetic).
WITH s AS (
    SELECT member_casual, count(*) AS n,
           sum(CAST(round(trip_duration_min * 60) AS BIGINT)) AS secs,
           CAST(round(2 * quantile_cont(CAST(round(trip_duration_min * 60) AS BIGINT), 0.5)) AS BIGINT) AS twice_median,
           count(*) FILTER (WHERE is_weekend) AS weekend
    FROM stage_trips GROUP BY member_casual
)
SELECT member_casual, CAST(n AS BIGINT) AS total_rides,
       ((20 * secs + 60 * n) // (120 * n)) / 10.0 AS avg_duration_min,
       ((20 * twice_median + 120) // 240) / 10.0 AS median_duration_min,
       ((2000 * weekend + n) // (2 * n)) / 10.0 AS pct_weekend_rides
FROM s
