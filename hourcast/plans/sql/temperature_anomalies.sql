WITH readings AS (
    SELECT location_name, time, temperature_2m FROM weather_forecast WHERE isfinite(temperature_2m)
), wanted AS (
    SELECT *, epoch_us(time) + 86400000000 * unnest(range(-7, 0) || range(1, 8)) AS peer_time
    FROM readings
)
SELECT own.location_name, own.time, own.temperature_2m,
       count(*) AS peers,
       round(avg(peer.temperature_2m), 10) AS peer_mean,
       stddev_samp(peer.temperature_2m) AS peer_stddev,
       (own.temperature_2m - avg(peer.temperature_2m)) / peer_stddev AS z_score
FROM wanted AS own
JOIN readings AS peer
    ON peer.location_name = own.location_name AND epoch_us(peer.time) = own.peer_time
GROUP BY 1, 2, 3
HAVING peers >= 5
    AND min(peer.temperature_2m) < max(peer.temperature_2m)
    AND round(abs(z_score), 6) >= 3
