-- Rides per hour across two-degree temperature bands by rider type.
WITH e AS (SELECT trip_hour, member_casual, CAST(2 * floor(temp_c / 2) AS INTEGER) AS temp_band
           FROM enrich_trips),
h AS (SELECT temp_band, count(DISTINCT trip_hour) AS hours FROM e GROUP BY 1)
SELECT e.temp_band, member_casual, CAST(count(*) AS BIGINT) AS rides, CAST(h.hours AS BIGINT) AS hours,
       count(*)::DOUBLE / h.hours AS rides_per_hour
FROM e JOIN h ON e.temp_band IS NOT DISTINCT FROM h.temp_band
GROUP BY e.temp_band, member_casual, h.hours
