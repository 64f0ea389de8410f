-- Hours loaded more than once, their versions and the reading staging keeps.
SELECT t.weather_hour, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (t.temp_c, t.precip_mm, t.wind_kmh, t.feels_like_c)) AS BIGINT)
           AS distinct_versions,
       min(t._ingested_at) AS first_ingested_at, max(t._ingested_at) AS last_ingested_at,
       max(t.temp_c) - min(t.temp_c) AS temp_spread, k.temp_c AS kept_temp_c
FROM typed_weather t LEFT JOIN stage_weather k USING (weather_hour)
WHERE t.weather_hour IS NOT NULL
GROUP BY t.weather_hour, k.temp_c
HAVING count(*) >= 2
