-- Each response once, with its body as `document` if that is valid JSON.
SELECT DISTINCT ON (run_id, location_seq) *, if(json_valid(body), body, NULL)::JSON AS document
FROM forecast_responses
