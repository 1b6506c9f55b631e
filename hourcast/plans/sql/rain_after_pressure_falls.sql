WITH stored AS {{finite_forecasts}},
falls AS (
    SELECT now.location_name, now.time,
           round(earlier.surface_pressure - now.surface_pressure, 6) AS fall_hpa
    FROM stored AS now
    JOIN stored AS earlier
        ON earlier.location_name = now.location_name AND earlier.time = now.time - INTERVAL 3 HOURS
    WHERE fall_hpa >= 3
)
SELECT falls.location_name, falls.time, fall_hpa,
       count(later.time) AS following_hours,
       round(sum(later.precipitation), 6) AS precip_next_12h_mm,
       max(later.wind_speed_10m) AS max_wind_next_12h_kmh,
       min(later.time) FILTER (later.precipitation > 0) AS first_rain_time
FROM falls
LEFT JOIN stored AS later
    ON later.location_name = falls.location_name
    AND later.time > falls.time AND later.time <= falls.time + INTERVAL 12 HOURS
GROUP BY ALL
