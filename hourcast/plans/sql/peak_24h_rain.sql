SELECT *
FROM (
    SELECT location_name,
           date_trunc('month', forecast_day)::DATE AS month,
           time AS window_end,
           round(sum(precipitation) OVER past_day, 6) AS precip_24h_mm,
           count(*) OVER past_day AS window_hours
    FROM {{dated_forecasts}}
    WHERE precipitation IS NOT NULL
    WINDOW past_day AS (
        PARTITION BY location_name ORDER BY epoch_us(time)
        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    )
)
QUALIFY row_number() OVER (
    PARTITION BY location_name, month ORDER BY precip_24h_mm DESC, window_end
) = 1
