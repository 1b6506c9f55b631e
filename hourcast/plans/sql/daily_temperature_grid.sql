WITH parallels AS (
    SELECT *, (round(latitude * 4) + unnest(range(-2, 3))) / 4 AS grid_latitude FROM {{sites}}
), points AS (
    SELECT *, unnest(range(-720, 720)) / 4 AS grid_longitude
    FROM parallels
    WHERE abs(grid_latitude) <= 90
), nearby AS MATERIALIZED (
    SELECT name, grid_latitude, grid_longitude,
           round(2 * 6371 * asin(least(1, sqrt(
               sin(radians(grid_latitude - latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(grid_latitude))
                 * sin(radians(grid_longitude - longitude) / 2) ^ 2
           ))), 3) AS distance_km
    FROM points
    WHERE distance_km <= 30
), means AS (
    SELECT location_name AS name, forecast_day, avg(temperature_2m) AS mean
    FROM {{dated_forecasts}}
    WHERE temperature_2m IS NOT NULL
    GROUP BY ALL
)
SELECT forecast_day, grid_latitude AS latitude, grid_longitude AS longitude, count(*) AS sites,
       round(weighted_avg(mean, 1 / greatest(distance_km, 1) ^ 2), 10) AS temp_c
FROM nearby JOIN means USING (name)
GROUP BY ALL
