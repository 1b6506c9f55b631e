SELECT location_name, time, temperature_2m,
       round((avg(temperature_2m) OVER recent)::DECIMAL(38, 10), 1)::DOUBLE AS moving_avg_temp
FROM {{finite_forecasts}}
WINDOW recent AS (
    PARTITION BY location_name ORDER BY time
    RANGE BETWEEN INTERVAL 6 HOURS PRECEDING AND CURRENT ROW
)
