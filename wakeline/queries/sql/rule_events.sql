-- uses: going_dark, loitering, speed_inconsistency, identity_inconsistency, port_approach_no_arrival, labelled_pings
-- The findings of all five rules, before weather is considered.
SELECT anomaly_type, mmsi, ts, end_ts, lat, lon, vessel_type, near_port, port_name, metric
FROM (
    SELECT 'going_dark' AS anomaly_type, mmsi, ts, lat, lon, end_ts, gap_s::DOUBLE AS metric FROM going_dark
    UNION ALL SELECT 'loitering', mmsi, ts, lat, lon, end_ts, duration_s FROM loitering
    UNION ALL SELECT 'speed_inconsistency', mmsi, ts, lat, lon, end_ts, implied_kn FROM speed_inconsistency
    UNION ALL SELECT 'identity_inconsistency', mmsi, ts, lat, lon, ts, name_count FROM identity_inconsistency
    UNION ALL SELECT 'port_approach_no_arrival', mmsi, ts, lat, lon, end_ts, closest_km FROM port_approach_no_arrival
) JOIN labelled_pings USING (mmsi, ts, lat, lon)
