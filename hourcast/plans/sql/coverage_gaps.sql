SELECT *,
       (ceil(epoch_us(time_after) / 3.6e9) - floor(epoch_us(time_before) / 3.6e9) - 1)::BIGINT
           AS missing_hours
FROM (
    SELECT location_name,
           time AS time_before,
           lead(time) OVER (PARTITION BY location_name ORDER BY time) AS time_after
    FROM weather_forecast
)
WHERE missing_hours > 0
