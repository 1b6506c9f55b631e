-- The stored table after the runs that can load.
WITH stored AS {{finite_forecasts}},
merged AS (
    SELECT * REPLACE (
        first(id) OVER arrival AS id,
        first(latitude) OVER arrival AS latitude,
        first(longitude) OVER arrival AS longitude,
        first(elevation_m) OVER arrival AS elevation_m
    ), first((run_id, location_seq)) OVER arrival AS arrived
    FROM (FROM stored UNION ALL BY NAME FROM {{loadable_answers}})
    WINDOW arrival AS (PARTITION BY location_name, time ORDER BY run_id NULLS FIRST)
    QUALIFY lead(run_id) OVER arrival IS NULL
)
SELECT * EXCLUDE (run_id, location_seq, arrived) REPLACE (
    coalesce(id, (SELECT greatest(max(id), 0) FROM stored)
        + row_number() OVER (PARTITION BY id IS NULL ORDER BY arrived, time)) AS id
)
FROM merged
