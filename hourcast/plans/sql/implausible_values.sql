SELECT row_id, variable_name, run_id, location_name, time, value,
       CASE WHEN value < min_value THEN 'low' WHEN value > max_value THEN 'high' END AS side
FROM (
    UNPIVOT (SELECT * REPLACE (weather_code::DOUBLE AS weather_code) FROM {{finite_batches}})
    ON temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, wind_direction_10m,
       weather_code, surface_pressure
    INTO NAME variable_name VALUE value
)
JOIN hourly_variables USING (variable_name)
WHERE side IS NOT NULL
