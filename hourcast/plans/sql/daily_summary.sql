SELECT location_name,
       forecast_day,
       round(avg(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS daily_avg_temp,
       min(temperature_2m) AS daily_min_temp,
       max(temperature_2m) AS daily_max_temp,
       round(avg(wind_speed_10m)::DECIMAL(38, 10), 1)::DOUBLE AS daily_avg_wind_kmh,
       sum(precipitation) AS daily_precip_mm
FROM {{dated_forecasts}}
GROUP BY ALL
ORDER BY location_name, forecast_day
