-- The twenty most travelled routes between two different stations.
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER)
           AS rank,
       start_station_id, end_station_id, trips
FROM (SELECT start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS trips
      FROM stage_trips
      WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        AND start_station_id <> end_station_id
      GROUP BY ALL)
QUALIFY rank <= 20
