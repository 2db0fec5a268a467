-- uses: clean_pings, port_proximity_tiered
-- The clean pings with their port context, numbered along their track.
SELECT p.*, port_id IS NOT NULL AS near_port, port_id, port_name, port_km,
    row_number() OVER (PARTITION BY mmsi ORDER BY ts, lat, lon) AS ping_no
FROM clean_pings p
LEFT JOIN (
    SELECT * FROM port_proximity_tiered
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts, lat, lon ORDER BY port_km, port_id) = 1
) USING (mmsi, ts, lat, lon)
