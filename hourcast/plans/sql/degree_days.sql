SELECT *,
       sum(heating_degree_days) OVER so_far AS heating_to_date,
       sum(cooling_degree_days) OVER so_far AS cooling_to_date
FROM (
    SELECT location_name, forecast_day,
           avg(greatest(15.5 - temperature_2m, 0)) AS heating_degree_days,
           avg(greatest(temperature_2m - 22, 0)) AS cooling_degree_days
    FROM {{dated_forecasts}}
    WHERE temperature_2m IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY location_name ORDER BY forecast_day)
