SELECT to_timestamp(quarter * 900) AS window_start,
       to_timestamp(quarter * 900 + 3600) AS window_end,
       count(*) AS responses,
       count(error) AS failed,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS unanswered,
       failed / responses AS failure_rate
FROM (
    SELECT *, floor(epoch_us(fetched_at) / 9e8) - unnest(range(4)) AS quarter
    FROM (SELECT DISTINCT * FROM forecast_responses)
)
GROUP BY quarter
