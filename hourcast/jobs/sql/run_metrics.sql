WITH runs AS (
    SELECT run_id,
           count(*) AS responses,
           count(*) FILTER (status IN ('failed', 'unreadable')) AS skipped,
           CASE WHEN bool_or(status IN ('incomplete', 'ragged', 'bad_code')) THEN 'aborted'
                WHEN skipped = responses THEN 'no_data'
                ELSE 'ok' END AS outcome
    FROM {{response_triage}}
    GROUP BY run_id
), sizes AS (
    SELECT run_id, count(*) AS hours, count(DISTINCT (location_name, time)) AS keys
    FROM {{response_hours}}
    GROUP BY run_id
)
SELECT run_id, responses, skipped, outcome AS status,
       if(outcome = 'ok', coalesce(hours, 0), NULL) AS rows_flattened,
       if(outcome = 'ok', coalesce(keys, 0), NULL) AS rows_out,
       rows_flattened - rows_out AS duplicates_dropped
FROM runs LEFT JOIN sizes USING (run_id)
