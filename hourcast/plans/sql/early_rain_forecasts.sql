-- Every rain forecast but an hour's last, beside that last one.
SELECT location_name, time, fetched_at, precipitation,
       arg_max(precipitation, fetched_at) OVER same_hour AS final,
       floor((epoch_us(time) - epoch_us(fetched_at)) / 8.64e10)::INTEGER AS lead_days
FROM (
    SELECT DISTINCT ON (location_name, time, fetched_at) *
    FROM {{stamped_batches}}
    WHERE precipitation IS NOT NULL
    ORDER BY row_id
)
WINDOW same_hour AS (PARTITION BY location_name, time)
QUALIFY fetched_at < max(fetched_at) OVER same_hour
    AND time < max(fetched_at) OVER same_hour + INTERVAL 24 HOURS
