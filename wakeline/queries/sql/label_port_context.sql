-- uses: labelled_pings
SELECT mmsi, ts, lat, lon, near_port, port_id, port_name, port_km FROM labelled_pings
