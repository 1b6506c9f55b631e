SELECT time,
       max(temperature_2m) FILTER (location_name = 'Ostrelmoor') AS temp_a,
       max(temperature_2m) FILTER (location_name = 'Kelvarrick') AS temp_b,
       round((temp_a - temp_b)::DECIMAL(38, 10), 1)::DOUBLE AS temp_diff_c
FROM {{finite_forecasts}}
WHERE location_name IN ('Ostrelmoor', 'Kelvarrick')
GROUP BY time
HAVING count(*) = 2
ORDER BY abs(temp_a - temp_b)::DECIMAL(38, 10) DESC NULLS FIRST, time
LIMIT 10
