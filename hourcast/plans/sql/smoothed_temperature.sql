WITH RECURSIVE readings AS MATERIALIZED (
    SELECT location_name, time, temperature_2m,
           row_number() OVER series AS position,
           coalesce(time > lag(time) OVER series + INTERVAL 6 HOURS, true) AS restarted
    FROM weather_forecast
    WHERE isfinite(temperature_2m)
    WINDOW series AS (PARTITION BY location_name ORDER BY time)
), levels AS (
    SELECT *, temperature_2m AS level FROM readings WHERE restarted
    UNION ALL
    SELECT next.*, 0.25 * next.temperature_2m + 0.75 * levels.level
    FROM levels
    JOIN readings AS next
        ON next.location_name = levels.location_name AND next.position = levels.position + 1
    WHERE NOT next.restarted
)
SELECT location_name, time, temperature_2m, round(level, 10) AS smoothed_temp, restarted FROM levels
