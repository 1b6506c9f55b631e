UNPIVOT (
    SELECT count(*) - count(location_name) AS null_name,
           count(*) - count(time) AS null_time,
           count(*) FILTER (length(location_name) > 100) AS long_name,
           count(*) FILTER (keyed) - count(DISTINCT (location_name, time)) FILTER (keyed)
               AS repeated_key,
           count(*) - count(id) AS null_id,
           count(id) - count(DISTINCT id) AS repeated_id
    FROM (SELECT *, location_name IS NOT NULL AND time IS NOT NULL AS keyed FROM weather_forecast)
) ON COLUMNS(*) INTO NAME rule VALUE violations
