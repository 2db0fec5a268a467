-- uses: ping_port_distances
SELECT * FROM ping_port_distances WHERE port_km <= radius_km
