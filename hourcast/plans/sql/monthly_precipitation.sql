SELECT location_name,
       timezone('UTC', date_trunc('month', forecast_day)::TIMESTAMP) AS month,
       round(sum(precipitation)::DECIMAL(38, 10), 1)::DOUBLE AS total_precip_mm,
       round(avg(precipitation)::DECIMAL(38, 10), 2)::DOUBLE AS avg_hourly_precip_mm,
       count(*) FILTER (precipitation > 0) AS wet_hours
FROM {{dated_forecasts}}
WHERE forecast_day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
GROUP BY ALL
ORDER BY location_name, month
