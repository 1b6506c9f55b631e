SELECT 'location_summary' AS report, count(*) AS row_count,
       count(DISTINCT location_name) AS location_count
FROM {{location_summary}}
UNION ALL
SELECT 'daily_summary', count(*), count(DISTINCT location_name)
FROM {{daily_summary}}
UNION ALL
SELECT 'windiest_hours', count(*), count(DISTINCT location_name)
FROM {{windiest_hours}}
UNION ALL
SELECT 'daily_temperature_rank', count(*), count(DISTINCT location_name)
FROM {{daily_temperature_rank}}
UNION ALL
SELECT 'latest_conditions', count(*), count(DISTINCT location_name)
FROM {{latest_conditions}}
UNION ALL
SELECT 'largest_hourly_changes', count(*), count(DISTINCT location_name)
FROM {{largest_hourly_changes}}
UNION ALL
SELECT 'monthly_precipitation', count(*), count(DISTINCT location_name)
FROM {{monthly_precipitation}}
UNION ALL
SELECT 'extreme_conditions', count(*), count(DISTINCT location_name)
FROM {{extreme_conditions}}
UNION ALL
SELECT 'moving_average_7h', count(*), count(DISTINCT location_name)
FROM {{moving_average_7h}}
UNION ALL
SELECT 'compare_locations', count(*), NULL
FROM {{compare_locations}}
UNION ALL
SELECT 'avg_city_temp', count(*), count(DISTINCT location_name)
FROM {{avg_city_temp}}
