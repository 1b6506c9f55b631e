WITH latest AS (
    SELECT DISTINCT ON (location_name, time, variable_name) *
    FROM {{extra_variables}}
    ORDER BY run_id DESC, location_seq, hour_index
), by_hour AS (
    SELECT location_name, time,
           max(value) FILTER (variable_name = 'dew_point_2m') AS dew_point_2m,
           max(value) FILTER (variable_name = 'wind_gusts_10m') AS wind_gusts_10m,
           max(value) FILTER (variable_name = 'cloud_cover') AS cloud_cover
    FROM latest
    GROUP BY location_name, time
)
SELECT * FROM {{finite_forecasts}} LEFT JOIN by_hour USING (location_name, time)
