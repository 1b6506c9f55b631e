-- Each step carries the whole map along, and adds the empty cells beside it.
WITH RECURSIVE maps AS (
    SELECT 0 AS step, forecast_day,
           floor(latitude * 4)::INTEGER AS lat_cell, floor(longitude * 4)::INTEGER AS lon_cell,
           0 AS fill_round, avg(temperature_2m) AS temp_c
    FROM {{dated_forecasts}}
    WHERE temperature_2m IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY 2, 3, 4
    UNION ALL
    SELECT step + 1, forecast_day, lat_cell + north, lon_cell + east,
           coalesce(max(fill_round) FILTER (north = east), step + 1),
           coalesce(max(temp_c) FILTER (north = east), avg(temp_c))
    FROM (
        SELECT *, unnest([0, 1, -1, 0, 0]) AS north, unnest([0, 0, 0, 1, -1]) AS east
        FROM maps
        WHERE step < 4
    )
    GROUP BY step, forecast_day, lat_cell + north, lon_cell + east
)
SELECT forecast_day, lat_cell, lon_cell, fill_round, round(temp_c, 10) AS temp_c
FROM maps
WHERE step = 4
