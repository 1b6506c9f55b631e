SELECT later.location_name, later.time, later.temperature_2m, earlier.temperature_2m AS prev_temp,
       round((later.temperature_2m - prev_temp)::DECIMAL(38, 10), 1)::DOUBLE AS temp_change_1h
FROM {{finite_forecasts}} AS later
ASOF JOIN {{finite_forecasts}} AS earlier
    ON later.location_name = earlier.location_name AND later.time > earlier.time
WHERE prev_temp IS NOT NULL
ORDER BY abs(later.temperature_2m - prev_temp)::DECIMAL(38, 10) DESC NULLS FIRST, 1, 2
LIMIT 10
