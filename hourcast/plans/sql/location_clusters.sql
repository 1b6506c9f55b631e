WITH RECURSIVE hops AS MATERIALIZED (
    SELECT * FROM {{site_distances}} WHERE distance_km <= 10
), reachable AS (
    SELECT name AS location_name, name FROM {{sites}}
    UNION
    SELECT location_name, other_name FROM reachable JOIN hops USING (name)
)
SELECT location_name, min(name) AS cluster_name, count(*) AS cluster_size
FROM reachable
GROUP BY location_name
