SELECT location_name, time, temperature_2m, wind_speed_10m, precipitation,
       coalesce(temperature_2m >= 28, false) AS is_hot,
       coalesce(temperature_2m <= 0, false) AS is_cold,
       coalesce(wind_speed_10m >= 40, false) AS is_windy,
       coalesce(precipitation >= 3, false) AS is_wet
FROM {{finite_forecasts}}
WHERE is_hot OR is_cold OR is_windy OR is_wet
