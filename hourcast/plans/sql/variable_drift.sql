WITH usable AS (
    SELECT run_id, location_seq FROM {{decoded_responses}} SEMI JOIN forecast_runs USING (run_id)
    WHERE status = 'ok'
), mentions AS (
    SELECT run_id, variable_name, location_seq
    FROM usable JOIN {{hourly_members}} USING (run_id, location_seq)
    UNION ALL
    SELECT run_id,
           replace(regexp_replace(lower(unnest(variable_names)), '^\s+|\s+$', '', 'g'), ' ', '_'),
           NULL
    FROM forecast_runs
)
SELECT run_id, variable_name,
       bool_or(location_seq IS NULL) AS requested,
       responses,
       count(DISTINCT location_seq) AS returned_in,
       CASE WHEN NOT requested THEN 'unexpected'
            WHEN returned_in < responses THEN 'missing'
            ELSE 'none' END AS drift
FROM mentions JOIN (SELECT run_id, count(*) AS responses FROM usable GROUP BY ALL) USING (run_id)
WHERE variable_name <> 'time'
GROUP BY run_id, variable_name, responses
