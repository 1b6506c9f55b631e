WITH readings AS (
    SELECT location_name, time, temperature_2m FROM weather_forecast WHERE isfinite(temperature_2m)
), nearby AS MATERIALIZED (
    SELECT * FROM {{site_distances}} WHERE distance_km <= 25
)
SELECT own.location_name, own.time, own.temperature_2m,
       count(*) AS neighbours,
       median(other.temperature_2m) AS neighbour_median,
       round(own.temperature_2m - neighbour_median, 6) AS diff_c
FROM nearby
JOIN readings AS own ON own.location_name = name
JOIN readings AS other ON other.location_name = other_name AND other.time = own.time
GROUP BY 1, 2, 3
HAVING neighbours >= 3 AND abs(diff_c) > 8
