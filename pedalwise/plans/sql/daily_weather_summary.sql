-- Daily weather over every staged hour.
SELECT CAST(weather_hour AS DATE) AS weather_date, CAST(count(*) AS BIGINT) AS hours,
       CAST(avg(CAST(temp_c AS DECIMAL(18, 6))) AS DOUBLE) AS avg_temp_c,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       CAST(sum(CAST(precip_mm AS DECIMAL(18, 6))) AS DOUBLE) AS total_precip_mm,
       CAST(avg(CAST(wind_kmh AS DECIMAL(18, 6))) AS DOUBLE) AS avg_wind_kmh,
       CAST(count(*) FILTER (WHERE precip_mm > 0) AS BIGINT) AS wet_hours
FROM stage_weather GROUP BY ALL
