WITH counted AS (
    SELECT batch.*, stored.id,
           row_number() OVER (PARTITION BY run_id, location_name, time) AS copy
    FROM forecast_batches AS batch LEFT JOIN weather_forecast AS stored USING (location_name, time)
)
SELECT run_id,
       count(*) AS row_count,
       count(*) FILTER (location_name IS NULL) AS null_names,
       count(*) FILTER (time IS NULL) AS null_times,
       count(*) FILTER (length(location_name) > 100) AS long_names,
       count(*) FILTER (copy = 2 AND location_name IS NOT NULL AND time IS NOT NULL)
           AS repeated_keys,
       count(DISTINCT id) AS stored_keys,
       null_names + null_times + long_names = 0 AS loadable
FROM counted
GROUP BY run_id
