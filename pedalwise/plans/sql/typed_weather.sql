-- Raw weather rows with parsed hour and readings (DuckDB dialect).
SELECT
    CASE WHEN regexp_full_match(trim(weather_time), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
         THEN try_cast(trim(weather_time) AS TIMESTAMP) END AS weather_hour,
    CASE WHEN regexp_full_match(trim(temperature_2m), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(trim(temperature_2m) AS DOUBLE) END AS temp_c,
    CASE WHEN regexp_full_match(trim(precipitation), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(trim(precipitation) AS DOUBLE) END AS precip_mm,
    CASE WHEN regexp_full_match(trim(wind_speed_10m), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(trim(wind_speed_10m) AS DOUBLE) END AS wind_kmh,
    CASE WHEN regexp_full_match(trim(apparent_temperature), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(trim(apparent_temperature) AS DOUBLE) END AS feels_like_c,
    _ingested_at
FROM raw_weather
