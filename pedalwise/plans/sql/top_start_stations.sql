-- Ten busiest start stations per month and rider type.
SELECT month, member_casual, CAST(rank AS INTEGER) AS rank, start_station_id, departures
FROM (
    SELECT month, member_casual, start_station_id, departures,
           row_number() OVER (PARTITION BY month, member_casual
                              ORDER BY departures DESC, start_station_id) AS rank
    FROM (SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, member_casual,
                 start_station_id, CAST(count(*) AS BIGINT) AS departures
          FROM stage_trips
          WHERE start_station_id IS NOT NULL AND member_casual IN ('member', 'casual')
          GROUP BY 1, 2, 3)
)
WHERE rank <= 10
