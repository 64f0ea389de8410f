-- Rides per hour in wet, dry and unknown-weather hours by rider type.
WITH e AS (SELECT trip_hour, member_casual,
                  CASE WHEN precip_mm > 0 THEN 'wet' WHEN precip_mm = 0 THEN 'dry'
                       ELSE 'unknown' END AS weather_state
           FROM enrich_trips),
h AS (SELECT weather_state, count(DISTINCT trip_hour) AS hours FROM e GROUP BY 1)
SELECT weather_state, member_casual, CAST(count(*) AS BIGINT) AS rides, CAST(h.hours AS BIGINT) AS hours,
       count(*)::DOUBLE / h.hours AS rides_per_hour
FROM e JOIN h USING (weather_state)
GROUP BY weather_state, member_casual, h.hours
