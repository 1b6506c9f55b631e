-- The first row per run and key, of the landed rows that the table can hold.
SELECT DISTINCT ON (run_id, location_name, time) * EXCLUDE (hour_index)
FROM {{flatten_hourly}}
WHERE time IS NOT NULL AND length(location_name) <= 100
ORDER BY location_seq, hour_index
