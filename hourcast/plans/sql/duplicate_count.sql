SELECT run_id, count(*) AS rows_in, count(DISTINCT (location_name, time)) AS rows_out,
       rows_in - rows_out AS duplicates_dropped
FROM forecast_batches
GROUP BY run_id
