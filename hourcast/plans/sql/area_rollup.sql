SELECT ['cell_day', 'cell', 'day', 'all'][grouping(lat_cell, forecast_day) + 1] AS level,
       lat_cell, lon_cell, forecast_day,
       count(DISTINCT location_name) AS locations,
       count(*) AS total_hours,
       round(avg(temperature_2m), 10) AS avg_temp_c,
       max(wind_speed_10m) AS max_wind_kmh,
       count(*) FILTER (precipitation > 0) AS wet_hours
FROM (
    SELECT *, floor(latitude)::INTEGER AS lat_cell, floor(longitude)::INTEGER AS lon_cell
    FROM {{dated_forecasts}}
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
GROUP BY CUBE ((lat_cell, lon_cell), forecast_day)
HAVING count(*) > 0
