WITH accepted AS (
    SELECT run_id,
           stored.id IS NULL AND run_id = min(run_id) OVER same_key AS inserts,
           run_id = max(run_id) OVER same_key AS is_current
    FROM {{accepted_batches}} LEFT JOIN weather_forecast AS stored USING (location_name, time)
    WINDOW same_key AS (PARTITION BY location_name, time)
)
SELECT run_id,
       if(count(inserts) > 0, 'committed', 'rejected') AS status,
       count(inserts) AS rows_upserted,
       count(*) FILTER (inserts) AS rows_inserted,
       count(*) FILTER (is_current) AS rows_current
FROM (SELECT DISTINCT run_id FROM forecast_batches) LEFT JOIN accepted USING (run_id)
GROUP BY run_id
