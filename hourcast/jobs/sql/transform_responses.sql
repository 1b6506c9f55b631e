SELECT * EXCLUDE (location_seq, hour_index) FROM {{tidy_rows}}
