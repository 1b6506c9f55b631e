SELECT location_name, time, fetched_at, temperature_2m, relative_humidity_2m, precipitation,
       wind_speed_10m, wind_direction_10m, weather_code, surface_pressure,
       count(DISTINCT fetched_at) OVER (PARTITION BY location_name, time) AS versions
FROM {{stamped_batches}}
WHERE fetched_at <= TIMESTAMPTZ '2026-07-03 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY location_name, time ORDER BY fetched_at DESC, row_id) = 1
