-- Rows of each raw table, repeats included.
SELECT 'raw_trips' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM raw_trips
UNION ALL SELECT 'raw_weather', CAST(count(*) AS BIGINT) FROM raw_weather
UNION ALL SELECT 'raw_holidays', CAST(count(*) AS BIGINT) FROM raw_holidays
