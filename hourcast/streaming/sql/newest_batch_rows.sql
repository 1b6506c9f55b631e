-- The newest batch row of each location and hour.
SELECT DISTINCT ON (location_name, time) * FROM {{stamped_batches}} ORDER BY fetched_at DESC, row_id
