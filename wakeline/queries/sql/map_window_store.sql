-- uses: labelled_pings, rule_events
WITH points AS (
    SELECT 'ping' AS layer, mmsi, ts, lat, lon, vessel_type, near_port FROM labelled_pings
    UNION ALL SELECT anomaly_type, mmsi, ts, lat, lon, vessel_type, near_port FROM rule_events
), windows (window_name, south, north, west, east) AS (
    VALUES ('world', -90, 90, -180, 180), ('busy_coast', 31, 32, -42, -41), ('antimeridian', -22, -21, 179.5, -179.5),
        ('equator', -0.5, 0.5, -18.5, -17), ('far_north', 79, 90, -180, 180)
)
SELECT window_name, points.*
FROM windows JOIN points ON lat BETWEEN south AND north
WHERE if(west > east, lon >= west OR lon <= east, lon BETWEEN west AND east)
