SELECT location_seq, grid_latitude, grid_longitude, name, count(*) AS responses,
       round(2 * 6371 * asin(least(1, sqrt(
           sin(radians(grid_latitude - latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(grid_latitude))
             * sin(radians(grid_longitude - longitude) / 2) ^ 2
       ))), 3) AS offset_km
FROM (
    SELECT location_seq, geography[1] AS grid_latitude, geography[2] AS grid_longitude
    FROM {{decoded_responses}}
    WHERE status = 'ok'
)
JOIN forecast_locations USING (location_seq)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    AND abs(grid_latitude) <= 90 AND abs(grid_longitude) <= 180
GROUP BY ALL
