-- Daily departures, arrivals, net flow and its running total per station.
WITH events AS (
    SELECT start_station_id AS station_id, trip_date AS date, 1 AS dep, 0 AS arr FROM stage_trips
    UNION ALL
    SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM stage_trips
),
g AS (SELECT station_id, date, CAST(sum(dep) AS BIGINT) AS departures,
             CAST(sum(arr) AS BIGINT) AS arrivals
      FROM events WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT station_id, date, departures, arrivals, arrivals - departures AS net_flow,
       CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net_flow
FROM g
