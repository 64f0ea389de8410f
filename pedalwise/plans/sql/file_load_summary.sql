-- Per loaded file: load time, rows, distinct rides, unparsed starts, start range.
SELECT source_file, min(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ride_id) AS BIGINT) AS distinct_ride_ids,
       CAST(count(*) FILTER (WHERE t_started_at IS NULL) AS BIGINT) AS unparsed_start_rows,
       min(t_started_at) AS min_start, max(t_started_at) AS max_start
FROM typed_trips GROUP BY source_file
