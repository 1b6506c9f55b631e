WITH coded AS (
    SELECT location_name, forecast_day, weather_code,
           weather_code <> lag(weather_code) OVER (
               PARTITION BY location_name, forecast_day ORDER BY time
           ) AS changed,
           count(*) OVER (PARTITION BY location_name, forecast_day, weather_code) AS hours
    FROM {{dated_forecasts}}
    WHERE weather_code IS NOT NULL
), days AS (
    SELECT location_name, forecast_day,
           count(*) AS coded_hours,
           first(weather_code ORDER BY hours DESC, weather_code DESC) AS weather_code,
           max(hours) AS condition_hours,
           count(*) FILTER (changed) AS code_changes
    FROM coded
    GROUP BY ALL
)
SELECT location_name, forecast_day, coded_hours, weather_code,
       coalesce(label, 'Other') AS weather_condition, condition_hours, code_changes
FROM days LEFT JOIN {{condition_labels}} USING (weather_code)
