SELECT location_name, kind,
       (row_number() OVER (
           PARTITION BY location_name, kind ORDER BY if(kind = 'coldest', value, -value), time
       ))::INTEGER AS place,
       time, value
FROM (
    SELECT location_name, time,
           unnest(['windiest', 'hottest', 'coldest', 'wettest']) AS kind,
           unnest([wind_speed_10m, temperature_2m, temperature_2m, precipitation]) AS value
    FROM {{finite_forecasts}}
)
WHERE value IS NOT NULL
QUALIFY place <= 5
