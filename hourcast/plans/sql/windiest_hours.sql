SELECT location_name, time, wind_speed_10m AS wind_speed_kmh, wind_direction_10m, temperature_2m
FROM {{finite_forecasts}}
ORDER BY wind_speed_kmh DESC NULLS FIRST, location_name, time
LIMIT 5
