WITH newest AS (
    SELECT * REPLACE (
        first(latitude) OVER arrival AS latitude,
        first(longitude) OVER arrival AS longitude,
        first(elevation_m) OVER arrival AS elevation_m
    ), first(row_id) OVER arrival AS arrived
    FROM {{finite_batches}}
    WHERE time IS NOT NULL AND length(location_name) <= 100
    WINDOW arrival AS (PARTITION BY location_name, time ORDER BY row_id)
    QUALIFY row_number() OVER (
        PARTITION BY location_name, time ORDER BY fetched_at DESC NULLS LAST, row_id
    ) = 1
)
SELECT row_number() OVER (ORDER BY arrived) AS id, * EXCLUDE (run_id, row_id, arrived) FROM newest
