-- The first row per run and key, of the runs that break no constraint.
SELECT DISTINCT ON (run_id, location_name, time) *
FROM {{finite_batches}}
WHERE run_id NOT IN (
    SELECT run_id FROM forecast_batches
    WHERE location_name IS NULL OR time IS NULL OR length(location_name) > 100
)
ORDER BY row_id
