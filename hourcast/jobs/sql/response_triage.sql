SELECT run_id, location_seq, location_name, status,
       if(status IN ('ragged', 'bad_code', 'ok'), len(times), NULL) AS hourly_records
FROM {{decoded_responses}}
