SELECT location_name,
       local_day,
       ((epoch(timezone('Europe/London', (local_day + 1)::TIMESTAMP))
         - epoch(timezone('Europe/London', local_day::TIMESTAMP))) / 3600)::INTEGER AS hours_in_day,
       count(*) AS stored_hours,
       round(avg(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS daily_avg_temp,
       min(temperature_2m) AS daily_min_temp,
       max(temperature_2m) AS daily_max_temp,
       round(sum(precipitation)::DECIMAL(38, 10), 2)::DOUBLE AS daily_precip_mm
FROM (SELECT *, timezone('Europe/London', time)::DATE AS local_day FROM {{finite_forecasts}})
GROUP BY location_name, local_day
