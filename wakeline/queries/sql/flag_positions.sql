-- uses: rule_events
SELECT anomaly_type, mmsi, ts, lat, lon, vessel_type, near_port, port_name FROM rule_events
