SELECT name AS location_name,
       (row_number() OVER (PARTITION BY name ORDER BY distance_km, other_name))::INTEGER AS place,
       other_name AS neighbour_name,
       distance_km
FROM {{site_distances}}
QUALIFY place <= 3
