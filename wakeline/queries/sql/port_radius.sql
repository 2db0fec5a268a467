-- uses: normalize_harbor_size
SELECT *,
    (CASE harbor_size WHEN 'Large' THEN 10 WHEN 'Medium' THEN 5 WHEN 'Small' THEN 2 ELSE 1 END)::DOUBLE AS radius_km,
    coalesce(port_lat BETWEEN -90 AND 90 AND port_lon BETWEEN -180 AND 180, false) AS locatable
FROM normalize_harbor_size
