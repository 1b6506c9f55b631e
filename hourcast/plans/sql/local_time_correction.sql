SELECT run_id, location_seq, hour_index, location_name,
       time AS time_as_utc,
       -- Of two instants with the same wall-clock time, DuckDB takes the later.
       CASE WHEN zone <> '' THEN time
            WHEN timezone('Europe/London', in_london - INTERVAL 1 HOUR) = wall_clock
                THEN in_london - INTERVAL 1 HOUR
            ELSE in_london END AS time_corrected,
       time_corrected IS NOT NULL AND hour_index > min(hour_index) OVER (
           PARTITION BY run_id, location_seq, time_corrected
       ) AS collides
FROM (SELECT *, timezone('Europe/London', wall_clock) AS in_london FROM {{response_hours}})
