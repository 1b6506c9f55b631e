SELECT location_name,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][
           floor((wind_direction_10m + 22.5) / 45)::INTEGER % 8 + 1
       ] AS sector,
       count(*) AS sector_hours,
       count(*) FILTER (wind_speed_10m < 20) AS light_hours,
       count(*) FILTER (wind_speed_10m >= 20 AND wind_speed_10m < 40) AS moderate_hours,
       count(*) FILTER (wind_speed_10m >= 40) AS strong_hours,
       avg(wind_speed_10m) AS avg_wind_kmh,
       count(*) / sum(count(*)) OVER (PARTITION BY location_name) AS share
FROM {{finite_forecasts}}
WHERE wind_speed_10m >= 0 AND wind_direction_10m BETWEEN 0 AND 360
GROUP BY 1, 2
