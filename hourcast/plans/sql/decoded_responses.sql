-- Each response with its status, grid point and times.
WITH shapes AS (
    SELECT run_id, location_seq,
           bool_or(texts IS NULL) OR min(len(texts)) < max(len(texts)) AS ragged,
           bool_or(wins AND variable_name = 'weather_code' AND len(list_filter(
               numbers, lambda code: code <> trunc(code) OR code NOT BETWEEN -2147483648 AND 2147483647
           )) > 0) AS bad_code
    FROM {{hourly_members}}
    GROUP BY ALL
)
SELECT run_id, location_seq, location_name, fetched_at,
       CASE WHEN error IS NOT NULL THEN 'failed'
            WHEN document IS NULL THEN 'unreadable'
            WHEN NOT (json_exists(document, '$.latitude') AND json_exists(document, '$.longitude'))
                 OR json_type(document, '$.hourly.time') IS DISTINCT FROM 'ARRAY' THEN 'incomplete'
            WHEN ragged THEN 'ragged'
            WHEN bad_code THEN 'bad_code'
            ELSE 'ok' END AS status,
       list_transform(
           json_extract_string(document, ['$.latitude', '$.longitude', '$.elevation']),
           lambda text: if(
               regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                   AND isfinite(TRY_CAST(text AS DOUBLE)),
               TRY_CAST(text AS DOUBLE), NULL
           )
       ) AS geography,
       json_extract_string(document, '$.hourly.time[*]') AS times
FROM {{response_documents}} LEFT JOIN shapes USING (run_id, location_seq)
