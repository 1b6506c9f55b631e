-- Each listed name at its first entry that is on the globe.
SELECT DISTINCT ON (name) name, latitude, longitude
FROM forecast_locations
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
ORDER BY location_seq
