-- uses: labelled_steps
SELECT threshold_s::BIGINT AS threshold_s, places.near_port, count(mmsi) AS gaps, count(DISTINCT mmsi) AS vessels,
    coalesce(sum(elapsed_s), 0)::BIGINT AS silent_s
FROM (
    SELECT near_port, unnest([900, 1800, 3600, 7200, 14400, 28800, 86400]) AS threshold_s
    FROM (VALUES (true), (false)) v(near_port)
) places
LEFT JOIN labelled_steps s ON s.near_port = places.near_port AND elapsed_s > threshold_s
GROUP BY ALL
