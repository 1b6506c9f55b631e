SELECT location_name,
       count(*) AS total_hours,
       round(avg(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS avg_temp_c,
       round(min(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS min_temp_c,
       round(max(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS max_temp_c,
       round(avg(relative_humidity_2m)::DECIMAL(38, 10), 1)::DOUBLE AS avg_humidity_pct,
       round(sum(precipitation)::DECIMAL(38, 10), 2)::DOUBLE AS total_precip_mm
FROM {{finite_forecasts}}
GROUP BY location_name
ORDER BY location_name
