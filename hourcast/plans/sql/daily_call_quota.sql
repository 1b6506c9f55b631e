SELECT make_timestamp(epoch_us(started_at))::DATE AS run_day,
       count(DISTINCT run_id) AS runs,
       count(*) AS requests,
       count(DISTINCT (latitude, longitude, list_sort(list_distinct(variable_names))))
           AS distinct_requests,
       requests - distinct_requests AS calls_saved,
       requests / 10000 AS quota_share
FROM forecast_runs JOIN forecast_locations USING (list_id)
GROUP BY run_day
