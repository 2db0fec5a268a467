-- uses: labelled_pings
SELECT mmsi, ts, lat, lon, near_port, port_id, port_name FROM labelled_pings
QUALIFY ping_no = max(ping_no) OVER (PARTITION BY mmsi)
