-- Daily member and casual rides and the member share of the two.
SELECT trip_date, total_rides, member_rides, casual_rides,
       CASE WHEN member_rides + casual_rides > 0
            THEN member_rides::DOUBLE / (member_rides + casual_rides) END AS member_share
FROM (
    SELECT trip_date, CAST(count(*) AS BIGINT) AS total_rides,
           CAST(count(*) FILTER (WHERE member_casual = 'member') AS BIGINT) AS member_rides,
           CAST(count(*) FILTER (WHERE member_casual = 'casual') AS BIGINT) AS casual_rides
    FROM stage_trips GROUP BY trip_date
)
