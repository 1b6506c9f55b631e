-- Finite batch rows that have a location, an hour and a fetch time.
SELECT * FROM {{finite_batches}}
WHERE location_name IS NOT NULL AND time IS NOT NULL AND fetched_at IS NOT NULL
