-- Finite stored rows with their UTC date.
SELECT *, CAST(make_timestamp(epoch_us(time)) AS DATE) AS forecast_day FROM {{finite_forecasts}}
