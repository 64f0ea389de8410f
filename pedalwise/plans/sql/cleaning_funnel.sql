-- Raw rows per outcome: kept, or the first cleaning rule that removed them.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ride_id
        ORDER BY t_started_at ASC NULLS LAST, ride_id ASC NULLS LAST, rideable_type ASC NULLS LAST,
                 started_at ASC NULLS LAST, ended_at ASC NULLS LAST, start_station_name ASC NULLS LAST,
                 start_station_id ASC NULLS LAST, end_station_name ASC NULLS LAST,
                 end_station_id ASC NULLS LAST, start_lat ASC NULLS LAST, start_lng ASC NULLS LAST,
                 end_lat ASC NULLS LAST, end_lng ASC NULLS LAST, member_casual ASC NULLS LAST) AS rn
    FROM typed_trips
),
reasons AS (
    SELECT CASE
        WHEN rn > 1 THEN 'duplicate'
        WHEN t_started_at IS NULL THEN 'start_invalid'
        WHEN t_ended_at IS NULL THEN 'end_invalid'
        WHEN NOT (t_ended_at > t_started_at) THEN 'not_after_start'
        WHEN date_diff('hour', date_trunc('hour', t_started_at), date_trunc('hour', t_ended_at)) > 24 THEN 'over_24h'
        WHEN coalesce(date_diff('second', date_trunc('second', t_started_at), date_trunc('second', t_ended_at)) < 60
                      AND start_station_id = end_station_id AND start_station_id IS NOT NULL, TRUE)
             THEN 'false_start'
        ELSE 'kept' END AS reason
    FROM ranked
),
outcomes(reason) AS (VALUES ('kept'), ('duplicate'), ('start_invalid'), ('end_invalid'),
                            ('not_after_start'), ('over_24h'), ('false_start'))
SELECT o.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM outcomes o LEFT JOIN reasons r USING (reason)
GROUP BY o.reason
