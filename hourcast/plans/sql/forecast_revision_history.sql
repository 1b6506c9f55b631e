WITH versions AS (
    SELECT DISTINCT ON (location_name, time, fetched_at)
           location_name, time, fetched_at,
           struct_pack(temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m,
                       wind_direction_10m, weather_code, surface_pressure) AS measures
    FROM {{stamped_batches}}
    ORDER BY row_id
), marked AS (
    SELECT *,
           measures IS DISTINCT FROM lag(measures) OVER fetches AS opens,
           lead(fetched_at) OVER fetches AS next_fetch
    FROM versions
    WINDOW fetches AS (PARTITION BY location_name, time ORDER BY fetched_at)
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (
               PARTITION BY location_name, time ORDER BY fetched_at
           ) AS revision
    FROM marked
)
SELECT location_name, time, revision, min(fetched_at) AS valid_from,
       last(next_fetch ORDER BY fetched_at) AS valid_to, count(*) AS fetches, unnest(measures)
FROM numbered
GROUP BY location_name, time, revision, measures
