WITH failures AS (
    SELECT *,
           fetched_at > INTERVAL 24 HOURS + lag(fetched_at) OVER (
               PARTITION BY location_name ORDER BY fetched_at
           ) AS opens
    FROM (SELECT DISTINCT * FROM forecast_responses WHERE error IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_name ORDER BY fetched_at) AS burst
    FROM failures
)
SELECT location_name, min(fetched_at) AS first_failure_at, max(fetched_at) AS last_failure_at,
       count(*) AS failures, count(*) FILTER (http_status = 429) AS throttled
FROM numbered
GROUP BY location_name, burst
