-- uses: clean_pings, port_radius
-- Each clean ping with every port in the same band of latitude, which is wider than any zone.
SELECT mmsi, ts, lat, lon, port_id, port_name, radius_km,
    2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(port_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(port_lat)) * pow(sin(radians(port_lon - lon) / 2), 2)))) AS port_km
FROM clean_pings JOIN port_radius ON port_lat BETWEEN lat - 0.1 AND lat + 0.1
WHERE locatable
