-- Share of each station's departures that end where they started.
SELECT start_station_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE end_station_id = start_station_id) AS BIGINT) AS round_trips,
       100.0::DOUBLE * count(*) FILTER (WHERE end_station_id = start_station_id) / count(*)
           AS round_trip_pct
FROM stage_trips WHERE start_station_id IS NOT NULL GROUP BY ALL
