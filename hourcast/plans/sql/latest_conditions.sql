SELECT location_name, time, weather_code, coalesce(label, 'Other') AS weather_condition,
       temperature_2m, precipitation
FROM {{finite_forecasts}} LEFT JOIN {{condition_labels}} USING (weather_code)
WHERE weather_code IS NOT NULL
ORDER BY time DESC, location_name
LIMIT 20
