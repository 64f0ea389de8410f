-- Average rides per date-daypart by precipitation bucket.
SELECT daypart, precip_bucket, member_casual, CAST(count(DISTINCT trip_date) AS BIGINT) AS slots,
       CAST(sum(rides) AS BIGINT) AS rides,
       sum(rides)::DOUBLE / count(DISTINCT trip_date) AS avg_rides_per_slot,
       avg(avg_temp_c) AS avg_temp_c
FROM daypart_demand GROUP BY ALL
