-- uses: ping_port_distances
SELECT * EXCLUDE (radius_km) FROM ping_port_distances WHERE port_km <= 5
