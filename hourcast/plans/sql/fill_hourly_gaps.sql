WITH readings AS (
    SELECT location_name, epoch_us(time) AS instant, instant AS read_at, temperature_2m AS value
    FROM weather_forecast
    WHERE isfinite(temperature_2m)
), hours AS (
    SELECT location_name,
           3600000000 * unnest(generate_series(
               ceil(min(instant) / 3.6e9)::BIGINT, floor(max(instant) / 3.6e9)::BIGINT
           )) AS instant
    FROM readings
    GROUP BY location_name
), placed AS (
    SELECT location_name, instant, value,
           max(read_at) OVER earlier AS read_before,
           min(read_at) OVER later AS read_after,
           last_value(value IGNORE NULLS) OVER earlier AS value_before,
           first_value(value IGNORE NULLS) OVER later AS value_after
    FROM hours FULL JOIN readings USING (location_name, instant)
    WINDOW earlier AS (PARTITION BY location_name ORDER BY instant ROWS UNBOUNDED PRECEDING),
           later AS (
               PARTITION BY location_name ORDER BY instant
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           )
), bridged AS (
    SELECT *, if(
        value IS NULL AND read_after - read_before <= 6 * 3600000000,
        value_before
            + (value_after - value_before) * (instant - read_before) / (read_after - read_before),
        NULL
    ) AS line
    FROM placed
    WHERE instant % 3600000000 = 0
)
SELECT location_name,
       make_timestamptz(instant) AS time,
       coalesce(value, round(line, 10)) AS temperature_2m,
       CASE WHEN value IS NOT NULL THEN 'stored'
            WHEN line IS NOT NULL THEN 'interpolated'
            ELSE 'missing' END AS origin
FROM bridged
