WITH hot_days AS (
    SELECT location_name, forecast_day,
           max(temperature_2m) AS high,
           min(temperature_2m) AS low,
           first(time ORDER BY temperature_2m DESC, time) AS high_time,
           forecast_day - (row_number() OVER (
               PARTITION BY location_name ORDER BY forecast_day
           ))::INTEGER AS stretch
    FROM {{dated_forecasts}}
    WHERE temperature_2m IS NOT NULL
    GROUP BY location_name, forecast_day
    HAVING high >= 28
)
SELECT location_name, min(forecast_day) AS start_day, max(forecast_day) AS end_day,
       count(*) AS hot_days, max(high) AS peak_temp_c,
       first(high_time ORDER BY high DESC, high_time) AS peak_time, max(low) AS highest_low_c
FROM hot_days
GROUP BY location_name, stretch
HAVING count(*) >= 3
