-- Daily demand by the day's temperature and precipitation buckets.
SELECT temp_bucket, precip_bucket, member_casual, CAST(count(DISTINCT trip_date) AS BIGINT) AS days,
       CAST(sum(rides) AS BIGINT) AS rides,
       sum(rides)::DOUBLE / count(DISTINCT trip_date) AS avg_rides_per_day
FROM daily_demand GROUP BY ALL
