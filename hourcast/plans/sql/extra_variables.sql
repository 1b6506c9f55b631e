SELECT run_id, location_seq, variable_name, hour_index, location_name, time, value
FROM {{response_hours}} JOIN {{hourly_values}} USING (run_id, location_seq, hour_index)
WHERE variable_name NOT IN (
    'time', 'temperature_2m', 'relative_humidity_2m', 'precipitation', 'wind_speed_10m',
    'wind_direction_10m', 'weather_code', 'surface_pressure'
)
