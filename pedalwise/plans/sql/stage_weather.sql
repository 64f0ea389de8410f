-- One reading per parsed hour, latest ingestion first (NULL stamp latest).
SELECT weather_hour, temp_c, precip_mm, wind_kmh, feels_like_c
FROM typed_weather
QUALIFY row_number() OVER (
    PARTITION BY weather_hour
    ORDER BY _ingested_at DESC NULLS FIRST, temp_c ASC NULLS LAST, precip_mm ASC NULLS LAST,
             wind_kmh ASC NULLS LAST, feels_like_c ASC NULLS LAST) = 1
   AND weather_hour IS NOT NULL
