WITH firsts AS (
    SELECT DISTINCT ON (run_id, location_name, time) * FROM {{finite_batches}} ORDER BY row_id
)
SELECT run_id, time, a.temperature_2m AS temp_a, b.temperature_2m AS temp_b,
       round((temp_a - temp_b)::DECIMAL(38, 10), 1)::DOUBLE AS temp_diff_c
FROM firsts AS a JOIN firsts AS b USING (run_id, time)
WHERE a.location_name = 'Ostrelmoor' AND b.location_name = 'Kelvarrick'
