-- The stored table after the accepted runs, and then the sound rows of the rejected ones.
WITH stored AS {{finite_forecasts}},
judged AS (
    SELECT *, location_name IS NULL OR time IS NULL OR length(location_name) > 100 AS broken,
           bool_or(broken) OVER (PARTITION BY run_id) AS repaired
    FROM {{finite_batches}}
), sent AS (
    SELECT DISTINCT ON (run_id, location_name, time) * EXCLUDE (broken)
    FROM judged
    WHERE NOT broken
    ORDER BY row_id
), merged AS (
    SELECT * REPLACE (
        first(id) OVER arrival AS id,
        first(latitude) OVER arrival AS latitude,
        first(longitude) OVER arrival AS longitude,
        first(elevation_m) OVER arrival AS elevation_m
    ), first((repaired, run_id, row_id)) OVER arrival AS arrived
    FROM (FROM stored UNION ALL BY NAME FROM sent)
    WINDOW arrival AS (PARTITION BY location_name, time ORDER BY repaired NULLS FIRST, run_id)
    QUALIFY lead(run_id) OVER arrival IS NULL
)
SELECT * EXCLUDE (run_id, row_id, repaired, arrived) REPLACE (
    coalesce(id, (SELECT greatest(max(id), 0) FROM stored)
        + row_number() OVER (PARTITION BY id IS NULL ORDER BY arrived, time)) AS id
)
FROM merged
