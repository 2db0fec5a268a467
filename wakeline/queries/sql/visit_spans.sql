-- uses: labelled_pings
-- Port visits, with the numbers of their first and last ping.
SELECT mmsi, row_number() OVER (PARTITION BY mmsi ORDER BY min(ping_no)) AS visit_no, port_id,
    min(ts) AS ts, max(ts) AS end_ts, count(*) AS pings, min(port_km) AS closest_km, min(sog) AS min_sog,
    coalesce(min(sog) <= 0.5, false) AS arrived, min(ping_no) AS first_no, max(ping_no) AS last_no
FROM (SELECT *, ping_no - row_number() OVER (PARTITION BY mmsi, port_id ORDER BY ping_no) AS run FROM labelled_pings)
WHERE near_port
GROUP BY mmsi, port_id, run
