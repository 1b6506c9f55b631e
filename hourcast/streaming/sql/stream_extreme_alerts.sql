SELECT location_name, time, kind,
       min(fetched_at) FILTER (shown) AS first_raised_at,
       max(fetched_at) FILTER (shown) AS last_raised_at,
       first(shown ORDER BY fetched_at DESC, row_id) IS TRUE AS active,
       first(value ORDER BY fetched_at DESC, row_id) AS current_value
FROM (
    SELECT location_name, time, fetched_at, row_id,
           unnest(['hot', 'cold', 'windy', 'wet']) AS kind,
           unnest([temperature_2m, temperature_2m, wind_speed_10m, precipitation]) AS value,
           unnest([temperature_2m >= 28, temperature_2m <= 0, wind_speed_10m >= 40,
                   precipitation >= 3]) AS shown
    FROM {{stamped_batches}}
)
GROUP BY location_name, time, kind
HAVING bool_or(shown)
