-- First and last parseable start date over all raw trip rows.
SELECT CAST(min(t_started_at) AS DATE) AS start_date, CAST(max(t_started_at) AS DATE) AS end_date
FROM typed_trips
