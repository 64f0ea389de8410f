-- Straight-line distance per rider type.
WITH d AS (
    SELECT member_casual,
           2 * 6371.0088 * asin(sqrt(pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
               + cos(radians(start_lat)) * cos(radians(end_lat))
                 * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2))) AS km
    FROM stage_trips
    WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL
      AND end_lng IS NOT NULL
)
SELECT member_casual, CAST(count(*) AS BIGINT) AS trips_with_coords, avg(km) AS avg_km,
       quantile_cont(km, 0.5) AS median_km, sum(km) AS total_km
FROM d GROUP BY member_casual
