-- uses: labelled_pings
SELECT port_id, window_start, count(*) AS pings, count(DISTINCT mmsi) AS vessels
FROM (
    SELECT port_id, mmsi, time_bucket(INTERVAL 15 MINUTE, ts) - unnest(range(4)) * INTERVAL 15 MINUTE AS window_start
    FROM labelled_pings WHERE near_port
)
GROUP BY ALL
