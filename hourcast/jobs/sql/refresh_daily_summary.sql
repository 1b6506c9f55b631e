SELECT location_name,
       make_timestamp(epoch_us(time))::DATE AS forecast_day,
       round(avg(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS daily_avg_temp,
       min(temperature_2m) AS daily_min_temp,
       max(temperature_2m) AS daily_max_temp,
       round(avg(wind_speed_10m)::DECIMAL(38, 10), 1)::DOUBLE AS daily_avg_wind_kmh,
       sum(precipitation) AS daily_precip_mm,
       count(loaded) > 0 AS refreshed
FROM {{load_batches}}
LEFT JOIN (SELECT DISTINCT location_name, time, true AS loaded FROM {{accepted_batches}})
    USING (location_name, time)
GROUP BY ALL
