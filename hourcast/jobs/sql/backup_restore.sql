WITH data_lines AS (
    SELECT line_id,
           list_transform(string_split(line, chr(9)), lambda field: nullif(field, '\N')) AS fields
    FROM backup_lines
    QUALIFY lag(
        CASE WHEN starts_with(line, 'COPY public.weather_forecast (') THEN true
             WHEN line = '\.' THEN false END IGNORE NULLS
    ) OVER (PARTITION BY file_name ORDER BY line_id)
), typed AS (
    SELECT line_id, fields,
           TRY_CAST(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) AS id,
           array_to_string(list_transform(string_split(fields[2], '\\'), lambda part:
               replace(replace(replace(part, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))
           ), '\') AS location_name,
           TRY_CAST(fields[3] AS DOUBLE) AS latitude,
           TRY_CAST(fields[4] AS DOUBLE) AS longitude,
           TRY_CAST(fields[5] AS DOUBLE) AS elevation_m,
           TRY_CAST(regexp_extract(fields[6], '^.{19}(\.\d{1,6})?[+-]\d\d$') AS TIMESTAMPTZ) AS time,
           TRY_CAST(fields[7] AS DOUBLE) AS temperature_2m,
           TRY_CAST(fields[8] AS DOUBLE) AS relative_humidity_2m,
           TRY_CAST(fields[9] AS DOUBLE) AS precipitation,
           TRY_CAST(fields[10] AS DOUBLE) AS wind_speed_10m,
           TRY_CAST(fields[11] AS DOUBLE) AS wind_direction_10m,
           TRY_CAST(regexp_extract(fields[12], '^[+-]?\d+$') AS INTEGER) AS weather_code,
           TRY_CAST(fields[13] AS DOUBLE) AS surface_pressure,
           TRY_CAST(regexp_extract(fields[14], '^.{19}(\.\d{1,6})?[+-]\d\d$') AS TIMESTAMPTZ)
               AS fetched_at
    FROM data_lines
    WHERE len(fields) = 14
), first_per_id AS (
    SELECT DISTINCT ON (id) *
    FROM typed
    WHERE list_count([UNPACK(COLUMNS(* EXCLUDE (line_id, fields))::VARCHAR)]) = list_count(fields)
        AND id IS NOT NULL AND time IS NOT NULL AND length(location_name) <= 100
    ORDER BY line_id
)
SELECT DISTINCT ON (location_name, time) * EXCLUDE (line_id, fields) REPLACE (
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
FROM first_per_id
ORDER BY line_id
