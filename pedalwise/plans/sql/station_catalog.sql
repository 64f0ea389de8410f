-- Station dimension derived from staged trips.
WITH names AS (
    SELECT start_station_id AS id, start_station_name AS name FROM stage_trips
    UNION ALL
    SELECT end_station_id, end_station_name FROM stage_trips
),
counted AS (SELECT id, name, count(*) AS n FROM names
            WHERE id IS NOT NULL AND name IS NOT NULL AND name <> '' GROUP BY ALL),
usual AS (SELECT id, name FROM counted
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, name) = 1),
variants AS (SELECT id, count(*) AS v FROM counted GROUP BY id),
dep AS (SELECT start_station_id AS id, count(*) AS d, quantile_cont(start_lat, 0.5) AS lat,
               quantile_cont(start_lng, 0.5) AS lng
        FROM stage_trips WHERE start_station_id IS NOT NULL GROUP BY 1),
arr AS (SELECT end_station_id AS id, count(*) AS a FROM stage_trips
        WHERE end_station_id IS NOT NULL GROUP BY 1),
nodes AS (SELECT id FROM dep UNION SELECT id FROM arr)
SELECT nodes.id AS station_id, usual.name AS station_name,
       CAST(coalesce(variants.v, 0) AS BIGINT) AS name_variants,
       CAST(coalesce(dep.d, 0) AS BIGINT) AS departures,
       CAST(coalesce(arr.a, 0) AS BIGINT) AS arrivals, dep.lat, dep.lng
FROM nodes
LEFT JOIN usual USING (id) LEFT JOIN variants USING (id)
LEFT JOIN dep USING (id) LEFT JOIN arr USING (id)
