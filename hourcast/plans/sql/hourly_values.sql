-- Every element of every winning hourly array, as a finite number or null.
SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
FROM (
    SELECT run_id, location_seq, variable_name,
           (generate_subscripts(numbers, 1) - 1)::INTEGER AS hour_index,
           unnest(numbers) AS value
    FROM {{hourly_members}}
    WHERE wins
)
