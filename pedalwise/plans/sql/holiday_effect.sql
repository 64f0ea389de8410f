-- Average daily rides on holidays, weekends and weekdays by rider type.
WITH d AS (SELECT trip_date, member_casual, count(*) AS rides FROM stage_trips GROUP BY ALL),
typed AS (
    SELECT d.*, CASE WHEN h.holiday_date IS NOT NULL THEN 'holiday'
                     WHEN isodow(d.trip_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM d LEFT JOIN stage_holidays h ON h.holiday_date = d.trip_date
),
days AS (SELECT day_type, count(DISTINCT trip_date) AS days FROM typed GROUP BY day_type)
SELECT day_type, member_casual, CAST(sum(rides) AS BIGINT) AS rides, CAST(days AS BIGINT) AS days,
       sum(rides)::DOUBLE / days AS avg_rides_per_day
FROM typed JOIN days USING (day_type)
GROUP BY day_type, member_casual, days
