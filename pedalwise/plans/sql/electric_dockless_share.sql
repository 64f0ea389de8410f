-- Trips starting or ending off-station per month and bike type.
SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, rideable_type,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE start_station_id IS NULL) AS BIGINT) AS no_start_station,
       CAST(count(*) FILTER (WHERE end_station_id IS NULL) AS BIGINT) AS no_end_station,
       100.0::DOUBLE * count(*) FILTER (WHERE start_station_id IS NULL OR end_station_id IS NULL)
           / count(*) AS dockless_pct
FROM stage_trips GROUP BY ALL
