-- uses: clean_pings
-- The clean pings that carry a name, normalised and numbered along their track.
SELECT mmsi, ts, lat, lon,
    translate(trim(vessel_name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name,
    row_number() OVER (PARTITION BY mmsi ORDER BY ts, lat, lon) AS ping_no
FROM clean_pings
WHERE name != ''
