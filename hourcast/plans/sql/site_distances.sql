-- The distance between any two sites: the brute force that the cube search is tested against.
SELECT a.name, b.name AS other_name,
       round(2 * 6371 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ^ 2
       ))), 3) AS distance_km
FROM {{sites}} AS a JOIN {{sites}} AS b ON a.name <> b.name
