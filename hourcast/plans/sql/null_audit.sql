WITH kept AS (
    SELECT DISTINCT ON (run_id, location_name, time) * FROM {{finite_batches}} ORDER BY row_id
), present AS (
    SELECT run_id, count(*) AS batch_rows, count(COLUMNS(* EXCLUDE (row_id, run_id)))
    FROM kept
    GROUP BY run_id
)
SELECT run_id, column_name, batch_rows - filled AS null_count, batch_rows
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (run_id, batch_rows)) INTO NAME column_name VALUE filled)
WHERE null_count > 0
