SELECT location_seq, list_id, name,
       trim(name, ' ') = '' OR length(name) > 100 AS bad_name,
       NOT (abs(latitude) <= 90 AND abs(longitude) <= 180) AS bad_coordinates,
       row_number() OVER (PARTITION BY list_id, name ORDER BY location_seq) > 1 AS repeated_in_list,
       count(DISTINCT (latitude, longitude)) FILTER (NOT bad_coordinates) OVER (
           PARTITION BY name
       ) > 1 AS ambiguous_name,
       count(DISTINCT name) OVER (
           PARTITION BY trim(lower(nfc_normalize(name)), ' ')
       ) > 1 AS respelled
FROM forecast_locations
