-- One holiday request per calendar year of the span.
SELECT CAST(y AS INTEGER) AS year, 'US' AS country, CAST(60 AS INTEGER) AS timeout_s
FROM (SELECT unnest(range(year(start_date), year(end_date) + 1)) AS y FROM trip_span)
