-- Average rides per weekday, start hour and rider type over the calendar span.
WITH span AS (SELECT min(trip_date) AS lo, max(trip_date) AS hi FROM stage_trips),
cal AS (
    SELECT strftime(d, '%a') AS dow, count(*) AS days
    FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
    GROUP BY 1
)
SELECT day_of_week, CAST(hour(started_at) AS INTEGER) AS hour_of_day, member_casual,
       CAST(count(*) AS BIGINT) AS rides, CAST(c.days AS BIGINT) AS days,
       count(*)::DOUBLE / c.days AS avg_rides_per_day
FROM stage_trips JOIN cal c ON c.dow = day_of_week
GROUP BY day_of_week, hour(started_at), member_casual, c.days
