-- Raw trips with typed values next to the raw texts (DuckDB dialect).
SELECT
    r.*,
    lower(trim(r.member_casual)) AS t_member_casual,
    CASE WHEN regexp_full_match(trim(r.started_at), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
         THEN try_cast(trim(r.started_at) AS TIMESTAMP) END AS t_started_at,
    CASE WHEN regexp_full_match(trim(r.ended_at), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
         THEN try_cast(trim(r.ended_at) AS TIMESTAMP) END AS t_ended_at,
    trim(r.start_station_name) AS t_start_station_name,
    trim(r.end_station_name) AS t_end_station_name,
    CASE WHEN regexp_full_match(trim(r.start_lat), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(trim(r.start_lat) AS DOUBLE) END AS t_start_lat,
    CASE WHEN regexp_full_match(trim(r.start_lng), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(trim(r.start_lng) AS DOUBLE) END AS t_start_lng,
    CASE WHEN regexp_full_match(trim(r.end_lat), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(trim(r.end_lat) AS DOUBLE) END AS t_end_lat,
    CASE WHEN regexp_full_match(trim(r.end_lng), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(trim(r.end_lng) AS DOUBLE) END AS t_end_lng
FROM raw_trips r
