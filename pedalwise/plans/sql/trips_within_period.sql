-- Staged trips starting in March 2025 (half-open period).
SELECT *
FROM stage_trips
WHERE started_at >= TIMESTAMP '2025-03-01 00:00:00' AND started_at < TIMESTAMP '2025-04-01 00:00:00'
