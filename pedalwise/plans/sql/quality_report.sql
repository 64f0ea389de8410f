-- The 18 declared data tests over the staged, enriched and mart datasets.
SELECT dataset, column_name, check_name, failures, failures = 0 AS passed
FROM (
SELECT 'stage_trips' AS dataset, 'ride_id' AS column_name, 'unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT ride_id FROM stage_trips WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_trips' AS dataset, 'ride_id' AS column_name, 'not_null' AS check_name,
       CAST((SELECT count(*) FROM stage_trips WHERE ride_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_trips' AS dataset, 'member_casual' AS column_name, 'not_null' AS check_name,
       CAST((SELECT count(*) FROM stage_trips WHERE member_casual IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_trips' AS dataset, 'member_casual' AS column_name, 'accepted_values' AS check_name,
       CAST((SELECT count(DISTINCT member_casual) FROM stage_trips WHERE member_casual IS NOT NULL AND member_casual NOT IN ('member', 'casual')) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_trips' AS dataset, 'trip_hour' AS column_name, 'not_null' AS check_name,
       CAST((SELECT count(*) FROM stage_trips WHERE trip_hour IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_weather' AS dataset, 'weather_hour' AS column_name, 'unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT weather_hour FROM stage_weather WHERE weather_hour IS NOT NULL GROUP BY weather_hour HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_weather' AS dataset, 'weather_hour' AS column_name, 'not_null' AS check_name,
       CAST((SELECT count(*) FROM stage_weather WHERE weather_hour IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_holidays' AS dataset, 'holiday_date' AS column_name, 'unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT holiday_date FROM stage_holidays WHERE holiday_date IS NOT NULL GROUP BY holiday_date HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_holidays' AS dataset, 'holiday_date' AS column_name, 'not_null' AS check_name,
       CAST((SELECT count(*) FROM stage_holidays WHERE holiday_date IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'enrich_trips' AS dataset, 'ride_id' AS column_name, 'unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT ride_id FROM enrich_trips WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'enrich_trips' AS dataset, 'ride_id' AS column_name, 'not_null' AS check_name,
       CAST((SELECT count(*) FROM enrich_trips WHERE ride_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'daily_demand' AS dataset, 'rides' AS column_name, 'not_null' AS check_name,
       CAST((SELECT count(*) FROM daily_demand WHERE rides IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'daily_demand' AS dataset, 'member_casual' AS column_name, 'accepted_values' AS check_name,
       CAST((SELECT count(DISTINCT member_casual) FROM daily_demand WHERE member_casual IS NOT NULL AND member_casual NOT IN ('member', 'casual')) AS BIGINT) AS failures
UNION ALL
SELECT 'daypart_demand' AS dataset, 'rides' AS column_name, 'not_null' AS check_name,
       CAST((SELECT count(*) FROM daypart_demand WHERE rides IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'daypart_demand' AS dataset, 'daypart' AS column_name, 'accepted_values' AS check_name,
       CAST((SELECT count(DISTINCT daypart) FROM daypart_demand WHERE daypart IS NOT NULL AND daypart NOT IN ('morning', 'afternoon', 'evening', 'overnight')) AS BIGINT) AS failures
UNION ALL
SELECT 'daypart_demand' AS dataset, 'member_casual' AS column_name, 'accepted_values' AS check_name,
       CAST((SELECT count(DISTINCT member_casual) FROM daypart_demand WHERE member_casual IS NOT NULL AND member_casual NOT IN ('member', 'casual')) AS BIGINT) AS failures
UNION ALL
SELECT 'rider_summary' AS dataset, 'member_casual' AS column_name, 'unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT member_casual FROM rider_summary WHERE member_casual IS NOT NULL GROUP BY member_casual HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'rider_summary' AS dataset, 'member_casual' AS column_name, 'not_null' AS check_name,
       CAST((SELECT count(*) FROM rider_summary WHERE member_casual IS NULL) AS BIGINT) AS failures
)
