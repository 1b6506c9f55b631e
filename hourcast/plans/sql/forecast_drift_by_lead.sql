SELECT location_name, lead_days, count(*) AS forecasts,
       round(avg(temperature_2m - final), 10) AS bias_c,
       avg(abs(temperature_2m - final)) AS mae_c,
       sqrt(avg((temperature_2m - final) ^ 2)) AS rmse_c
FROM {{early_temperature_forecasts}}
GROUP BY ALL
