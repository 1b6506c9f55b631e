WITH sides AS (
    SELECT side, location_name, time,
           (temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m,
            wind_direction_10m, weather_code, surface_pressure) AS measures
    FROM (
        SELECT 'lost' AS side, * FROM {{backup_restore}}
        UNION ALL
        SELECT 'added', * FROM {{finite_forecasts}}
    )
), hours AS (
    SELECT location_name, time,
           CASE WHEN count(*) = 1 THEN min(side)
                WHEN count(DISTINCT measures) = 1 THEN 'unchanged'
                ELSE 'revised' END AS fate
    FROM sides
    GROUP BY ALL
)
SELECT location_name,
       count(*) FILTER (fate = 'unchanged') AS unchanged,
       count(*) FILTER (fate = 'revised') AS revised,
       count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate = 'lost') AS lost,
       min(time) FILTER (fate <> 'unchanged') AS first_difference
FROM hours
GROUP BY location_name
