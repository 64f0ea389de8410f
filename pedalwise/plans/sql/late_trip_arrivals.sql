-- Raw rows per start month and load month.
SELECT start_month, load_month, CAST(count(*) AS BIGINT) AS rows,
       CAST((year(load_month) - year(start_month)) * 12 + month(load_month) - month(start_month)
            AS INTEGER) AS months_late
FROM (SELECT CAST(date_trunc('month', t_started_at) AS DATE) AS start_month,
             CAST(date_trunc('month', loaded_at) AS DATE) AS load_month
      FROM typed_trips WHERE t_started_at IS NOT NULL)
GROUP BY start_month, load_month
