-- Departures per start station and date, split by rider type.
SELECT start_station_id, trip_date, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE member_casual = 'member') AS BIGINT) AS member_departures,
       CAST(count(*) FILTER (WHERE member_casual = 'casual') AS BIGINT) AS casual_departures
FROM stage_trips WHERE start_station_id IS NOT NULL GROUP BY ALL
