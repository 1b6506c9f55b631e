SELECT location_name,
       make_timestamp(epoch_us(time))::DATE AS forecast_day,
       count(*) AS forecast_hours,
       min(temperature_2m) AS daily_min_temp,
       max(temperature_2m) AS daily_max_temp,
       round(sum(precipitation), 6) AS daily_precip_mm,
       max(fetched_at) AS last_fetched_at
FROM {{newest_batch_rows}}
GROUP BY ALL
