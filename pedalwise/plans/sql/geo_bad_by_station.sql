-- Trips outside the service area or with unknown position, per start station.
SELECT start_station_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE geo_bad) AS BIGINT) AS geo_bad_trips,
       CAST(count(*) FILTER (WHERE geo_bad IS NULL) AS BIGINT) AS geo_unknown_trips
FROM stage_trips GROUP BY ALL
