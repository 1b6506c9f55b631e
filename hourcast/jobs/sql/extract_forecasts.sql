SELECT request.*, http_status,
       if(answer.run_id IS NULL, 'no answer', answer.error) AS error,
       length(body) AS body_chars,
       answer.run_id IS NOT NULL AND answer.error IS NULL AS fetched
FROM {{request_params}} AS request
LEFT JOIN (SELECT DISTINCT * FROM forecast_responses) AS answer
    ON answer.run_id = request.run_id AND answer.location_seq = request.location_seq
