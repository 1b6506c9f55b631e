-- The first row per run and key, of the runs that do not abort.
SELECT DISTINCT ON (run_id, location_name, time) *
FROM {{flatten_hourly}}
WHERE run_id NOT IN (
    SELECT run_id FROM {{response_triage}} WHERE status IN ('incomplete', 'ragged', 'bad_code')
)
ORDER BY location_seq, hour_index
