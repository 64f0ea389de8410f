-- Forms of the raw time texts and how many of each parse.
WITH v AS (
    SELECT 'started_at' AS column_name, started_at AS v, t_started_at AS p FROM typed_trips
    UNION ALL
    SELECT 'ended_at', ended_at, t_ended_at FROM typed_trips
)
SELECT column_name,
       CASE WHEN v IS NULL THEN 'null'
            WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'iso_space'
            WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN 'iso_t'
            WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.\d+') THEN 'iso_fraction'
            ELSE 'other' END AS form,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(p) AS BIGINT) AS parseable_rows
FROM v GROUP BY ALL
