SELECT run.run_id,
       count(entry.location_seq) AS expected,
       count(answer.fetched_at) AS landed,
       count(answer.error) AS failed,
       landed = expected AS complete,
       if(complete, max(answer.fetched_at), NULL) AS completed_at
FROM forecast_runs AS run
LEFT JOIN forecast_locations AS entry USING (list_id)
LEFT JOIN (SELECT DISTINCT * FROM forecast_responses) AS answer
    ON answer.run_id = run.run_id AND answer.location_seq = entry.location_seq
GROUP BY run.run_id
