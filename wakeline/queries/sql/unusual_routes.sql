-- uses: voyages
WITH routes AS (
    SELECT from_port_id, to_port_id, count(*) AS n FROM voyages
    WHERE impossible_moves = 0 AND arrive_ts < '2024-01-17' GROUP BY ALL
),
origins AS (
    SELECT from_port_id, sum(n)::BIGINT AS total, first(to_port_id ORDER BY n DESC, to_port_id) AS expected_port_id
    FROM routes GROUP BY ALL
)
SELECT mmsi, voyage_no, from_port_id, to_port_id, coalesce(total, 0) AS origin_voyages, coalesce(n, 0) AS route_voyages,
    route_voyages / total AS probability, expected_port_id, probability < 0.05 AS unusual
FROM voyages LEFT JOIN origins USING (from_port_id) LEFT JOIN routes USING (from_port_id, to_port_id)
WHERE impossible_moves = 0 AND arrive_ts >= '2024-01-17'
