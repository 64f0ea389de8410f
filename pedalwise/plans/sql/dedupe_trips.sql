-- One typed copy per ride id: earliest parsed start (NULL last), ties by the
-- raw columns in file order, ascending, NULL last.
SELECT ride_id, rideable_type, t_member_casual AS member_casual,
       t_started_at AS started_at, t_ended_at AS ended_at,
       t_start_station_name AS start_station_name, start_station_id,
       t_end_station_name AS end_station_name, end_station_id,
       t_start_lat AS start_lat, t_start_lng AS start_lng, t_end_lat AS end_lat, t_end_lng AS end_lng
FROM typed_trips
QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY t_started_at ASC NULLS LAST, ride_id ASC NULLS LAST, rideable_type ASC NULLS LAST,
             started_at ASC NULLS LAST, ended_at ASC NULLS LAST, start_station_name ASC NULLS LAST,
             start_station_id ASC NULLS LAST, end_station_name ASC NULLS LAST,
             end_station_id ASC NULLS LAST, start_lat ASC NULLS LAST, start_lng ASC NULLS LAST,
             end_lat ASC NULLS LAST, end_lng ASC NULLS LAST, member_casual ASC NULLS LAST) = 1
