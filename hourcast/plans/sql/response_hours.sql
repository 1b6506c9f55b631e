-- One row per usable response and position, with the time as text, wall clock and instant.
SELECT *,
       try_strptime(
           if(regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?(Z|[+-]\d\d:\d\d)?'),
              if(text[17] = ':', text[:19], text[:16] || ':00'), NULL),
           '%Y-%m-%dT%H:%M:%S'
       ) AS wall_clock,
       regexp_extract(text, '(Z|[+-]\d\d:\d\d)$') AS zone,
       TRY_CAST(wall_clock::VARCHAR || if(zone = '', 'Z', zone) AS TIMESTAMPTZ) AS time
FROM (
    SELECT * EXCLUDE (times),
           (generate_subscripts(times, 1) - 1)::INTEGER AS hour_index,
           unnest(times) AS text
    FROM {{decoded_responses}}
    WHERE status = 'ok'
)
