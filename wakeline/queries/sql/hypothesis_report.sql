-- uses: clean_pings, rule_events
WITH types AS (
    SELECT unnest(
        ['going_dark', 'loitering', 'speed_inconsistency', 'identity_inconsistency', 'port_approach_no_arrival']
    ) AS anomaly_type
),
tallied AS (SELECT *, count(*) OVER (PARTITION BY anomaly_type, mmsi) AS vessel_flags FROM rule_events)
SELECT anomaly_type,
    count(mmsi) AS flags, flags / (SELECT nullif(count(*), 0) FROM rule_events) AS flag_share,
    count(DISTINCT mmsi) AS vessels, vessels / (SELECT nullif(count(DISTINCT mmsi), 0) FROM clean_pings) AS vessel_share,
    count(*) FILTER (near_port) AS near_port_flags, count(*) FILTER (NOT near_port) AS open_water_flags,
    first(mmsi ORDER BY vessel_flags DESC, mmsi) AS top_mmsi, coalesce(max(vessel_flags), 0) AS top_mmsi_flags
FROM types LEFT JOIN tallied USING (anomaly_type)
GROUP BY anomaly_type
