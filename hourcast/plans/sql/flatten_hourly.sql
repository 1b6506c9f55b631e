SELECT run_id, location_seq, hour_index, location_name,
       geography[1] AS latitude, geography[2] AS longitude, geography[3] AS elevation_m, time,
       max(value) FILTER (variable_name = 'temperature_2m') AS temperature_2m,
       max(value) FILTER (variable_name = 'relative_humidity_2m') AS relative_humidity_2m,
       max(value) FILTER (variable_name = 'precipitation') AS precipitation,
       max(value) FILTER (variable_name = 'wind_speed_10m') AS wind_speed_10m,
       max(value) FILTER (variable_name = 'wind_direction_10m') AS wind_direction_10m,
       (max(value) FILTER (variable_name = 'weather_code'))::INTEGER AS weather_code,
       max(value) FILTER (variable_name = 'surface_pressure') AS surface_pressure,
       fetched_at
FROM {{response_hours}} JOIN {{hourly_values}} USING (run_id, location_seq, hour_index)
GROUP BY ALL
