WITH gaps AS (
    SELECT name AS location_a, other_name AS location_b, distance_km, a.time,
           round(a.temperature_2m - b.temperature_2m, 10) AS gap
    FROM {{site_distances}}
    JOIN {{finite_forecasts}} AS a ON a.location_name = name
    JOIN {{finite_forecasts}} AS b ON b.location_name = other_name AND b.time = a.time
    WHERE distance_km <= 25 AND name < other_name
)
SELECT location_a, location_b, distance_km, count(*) AS shared_hours,
       round(avg(gap), 10) AS mean_diff_c,
       first(gap ORDER BY abs(gap) DESC, time) AS widest_diff_c,
       first(time ORDER BY abs(gap) DESC, time) AS widest_time
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
