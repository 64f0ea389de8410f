-- The merged weather table equals staging over all ingestions.
SELECT * FROM stage_weather
