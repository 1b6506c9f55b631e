WITH versions AS (
    SELECT run_id, fetched_at,
           [temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m,
            wind_direction_10m, weather_code, surface_pressure] AS measures,
           lag(measures) OVER loads AS replaced,
           lag(fetched_at) OVER loads AS replaced_fetch
    FROM (FROM {{finite_forecasts}} UNION ALL BY NAME FROM {{accepted_batches}})
    WINDOW loads AS (PARTITION BY location_name, time ORDER BY run_id NULLS FIRST)
)
SELECT run_id,
       count(*) FILTER (replaced IS NULL) AS inserted,
       count(replaced) FILTER (replaced IS DISTINCT FROM measures) AS changed,
       count(replaced) FILTER (replaced IS NOT DISTINCT FROM measures) AS unchanged,
       count(*) FILTER (fetched_at < replaced_fetch) AS went_back,
       sum(len(list_filter(
           range(1, 8), lambda i: replaced[i] IS NOT NULL AND measures[i] IS NULL
       )))::BIGINT AS values_lost
FROM versions
WHERE run_id IS NOT NULL
GROUP BY run_id
