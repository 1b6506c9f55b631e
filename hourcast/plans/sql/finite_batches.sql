-- The batch rows with non-finite numbers as null.
SELECT * REPLACE (
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(elevation_m), elevation_m, NULL) AS elevation_m,
    if(isfinite(temperature_2m), temperature_2m, NULL) AS temperature_2m,
    if(isfinite(relative_humidity_2m), relative_humidity_2m, NULL) AS relative_humidity_2m,
    if(isfinite(precipitation), precipitation, NULL) AS precipitation,
    if(isfinite(wind_speed_10m), wind_speed_10m, NULL) AS wind_speed_10m,
    if(isfinite(wind_direction_10m), wind_direction_10m, NULL) AS wind_direction_10m,
    if(isfinite(surface_pressure), surface_pressure, NULL) AS surface_pressure
)
FROM forecast_batches
