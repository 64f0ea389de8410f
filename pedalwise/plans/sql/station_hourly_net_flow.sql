-- Hourly departures, arrivals and net flow per station.
WITH events AS (
    SELECT start_station_id AS station_id, trip_hour AS hour, 1 AS dep, 0 AS arr FROM stage_trips
    UNION ALL
    SELECT end_station_id, date_trunc('hour', ended_at), 0, 1 FROM stage_trips
)
SELECT station_id, hour, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM events WHERE station_id IS NOT NULL GROUP BY ALL
