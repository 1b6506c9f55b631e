SELECT location_name,
       count(location_seq) AS list_entries,
       count(id) AS stored_hours,
       max(time) AS last_time,
       max(fetched_at) AS last_fetched_at,
       CASE WHEN stored_hours = 0 THEN 'never_loaded'
            WHEN list_entries = 0 THEN 'unlisted'
            WHEN last_fetched_at + INTERVAL 24 HOURS
                 >= (SELECT max(fetched_at) FROM weather_forecast) THEN 'fresh'
            ELSE 'stale' END AS status
FROM (
    SELECT name AS location_name, location_seq FROM forecast_locations
    UNION ALL BY NAME
    SELECT * FROM weather_forecast
)
GROUP BY location_name
