SELECT lead_days,
       count(*) FILTER (precipitation > 0 AND final > 0) AS hits,
       count(*) FILTER (precipitation <= 0 AND final > 0) AS misses,
       count(*) FILTER (precipitation > 0 AND final <= 0) AS false_alarms,
       count(*) FILTER (precipitation <= 0 AND final <= 0) AS correct_dry,
       hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM {{early_rain_forecasts}}
GROUP BY lead_days
