-- Station ids paired with two or more distinct names.
WITH n AS (
    SELECT start_station_id AS id, start_station_name AS name FROM stage_trips
    UNION ALL
    SELECT end_station_id, end_station_name FROM stage_trips
),
d AS (SELECT DISTINCT id, name FROM n WHERE id IS NOT NULL AND name IS NOT NULL AND name <> '')
SELECT id AS station_id, CAST(count(*) AS BIGINT) AS name_count, list_sort(list(name)) AS names
FROM d GROUP BY id HAVING count(*) >= 2
