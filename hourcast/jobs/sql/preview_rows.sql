SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY location_seq, hour_index))::INTEGER AS place,
       * EXCLUDE (run_id, location_seq, hour_index)
FROM {{tidy_rows}}
QUALIFY place <= 10
