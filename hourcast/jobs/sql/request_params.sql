SELECT run_id, location_seq, name AS location_name, latitude, longitude,
       coalesce(array_to_string(variable_names, ','), '') AS hourly,
       'Europe/London' AS timezone,
       7 AS forecast_days
FROM forecast_runs JOIN forecast_locations USING (list_id)
