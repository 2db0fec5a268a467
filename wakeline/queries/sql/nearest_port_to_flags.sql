-- uses: rule_events, port_radius
WITH nearest AS (
    SELECT anomaly_type, mmsi, ts, lat, lon, min({
        'km': 2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(port_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(port_lat)) * pow(sin(radians(port_lon - lon) / 2), 2)))),
        'id': port_id
    }) FILTER (port_id IS NOT NULL) AS port
    FROM rule_events LEFT JOIN port_radius ON locatable
    WHERE NOT near_port
    GROUP BY ALL
)
SELECT anomaly_type, mmsi, ts, lat, lon, port_id, port_name, port.km AS port_km
FROM nearest LEFT JOIN port_radius ON port_id = port.id
