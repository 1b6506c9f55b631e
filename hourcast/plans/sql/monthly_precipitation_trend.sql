WITH months AS (
    SELECT location_name,
           date_trunc('month', forecast_day)::DATE AS month,
           count(*) AS valid_hours,
           round(sum(precipitation)::DECIMAL(38, 10), 1)::DOUBLE AS total_precip_mm,
           round((24 * avg(precipitation))::DECIMAL(38, 10), 2) AS rate
    FROM {{dated_forecasts}}
    WHERE precipitation IS NOT NULL
    GROUP BY ALL
)
SELECT this.location_name, this.month, this.valid_hours, this.total_precip_mm,
       this.rate::DOUBLE AS mm_per_day,
       (this.rate - before.rate)::DOUBLE AS change_mm_per_day,
       rank() OVER (PARTITION BY this.month ORDER BY this.rate DESC) AS wet_rank
FROM months AS this
LEFT JOIN months AS before
    ON before.location_name = this.location_name AND before.month + INTERVAL 1 MONTH = this.month
