-- The members of each response's hourly object. `wins` marks the first of a normalised name.
SELECT run_id, location_seq,
       replace(regexp_replace(lower(member.key), '^\s+|\s+$', '', 'g'), ' ', '_') AS variable_name,
       if(member.type = 'ARRAY', json_extract_string(member.value, '$[*]'), NULL) AS texts,
       list_transform(texts, lambda text: if(
           regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
           TRY_CAST(text AS DOUBLE), NULL
       )) AS numbers,
       row_number() OVER (
           PARTITION BY run_id, location_seq, variable_name ORDER BY member.id
       ) = 1 AS wins
FROM {{response_documents}}, json_each(document, '$.hourly') AS member
