-- Trips faster than 40 km/h in a straight line.
SELECT ride_id, km AS distance_km, trip_duration_min, km / (trip_duration_min / 60.0) AS speed_kmh
FROM (
    SELECT ride_id, trip_duration_min,
           2 * 6371.0088 * asin(sqrt(pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
               + cos(radians(start_lat)) * cos(radians(end_lat))
                 * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2))) AS km
    FROM stage_trips
    WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL
      AND end_lng IS NOT NULL
)
WHERE km / (trip_duration_min / 60.0) > 40
