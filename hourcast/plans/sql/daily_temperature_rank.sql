SELECT forecast_day,
       location_name,
       round(avg(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS avg_temp,
       rank() OVER (
           PARTITION BY forecast_day
           ORDER BY avg(temperature_2m)::DECIMAL(38, 10) DESC NULLS FIRST
       ) AS temp_rank
FROM {{dated_forecasts}}
GROUP BY forecast_day, location_name
ORDER BY forecast_day, temp_rank, location_name
