-- Each raw rider-type text, its count, normal form and acceptance.
SELECT member_casual AS raw_value, CAST(count(*) AS BIGINT) AS rows,
       lower(trim(member_casual)) AS normalized,
       CASE WHEN member_casual IS NULL THEN NULL
            ELSE lower(trim(member_casual)) IN ('member', 'casual') END AS accepted
FROM raw_trips GROUP BY member_casual
