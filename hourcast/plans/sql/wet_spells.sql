WITH marked AS (
    SELECT location_name, time, precipitation,
           lag(precipitation) OVER series > 0
               AND time <= lag(time) OVER series + INTERVAL 1 HOUR AS goes_on
    FROM {{finite_forecasts}}
    WINDOW series AS (PARTITION BY location_name ORDER BY time)
), numbered AS (
    SELECT *,
           count(*) FILTER (goes_on IS NOT TRUE) OVER (
               PARTITION BY location_name ORDER BY time
           ) AS spell
    FROM marked
    WHERE precipitation > 0
)
SELECT location_name, min(time) AS start_time, max(time) AS end_time, count(*) AS wet_hours,
       sum(precipitation) AS total_precip_mm, max(precipitation) AS peak_precip_mm,
       first(time ORDER BY precipitation DESC, time) AS peak_time
FROM numbered
GROUP BY location_name, spell
