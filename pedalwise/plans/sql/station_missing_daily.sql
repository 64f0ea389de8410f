-- Daily share of trips without a start station name.
SELECT trip_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE station_missing) AS BIGINT) AS station_missing_trips,
       100.0::DOUBLE * count(*) FILTER (WHERE station_missing) / count(*) AS missing_pct
FROM stage_trips GROUP BY ALL
