-- The tidy rows of requested answers, under their entries' names, of the runs that can load.
WITH requests AS (
    SELECT run_id, location_seq, location_name AS name FROM {{request_params}}
), answers AS (
    SELECT * EXCLUDE (name) REPLACE (name AS location_name)
    FROM {{flatten_hourly}} JOIN requests USING (run_id, location_seq)
)
SELECT DISTINCT ON (run_id, location_name, time) * EXCLUDE (hour_index)
FROM answers
WHERE run_id NOT IN (
    SELECT run_id FROM answers WHERE time IS NULL OR length(location_name) > 100
    UNION
    SELECT run_id FROM {{response_triage}} JOIN requests USING (run_id, location_seq)
    WHERE status IN ('incomplete', 'ragged', 'bad_code')
)
ORDER BY location_seq, hour_index
