-- uses: labelled_pings, join_weather
SELECT mmsi, ts, lat, lon, sog, vessel_name, vessel_type, near_port, port_id, port_name, port_km,
    cell_y, cell_x, hour_ts, wind_kmh, visibility_m
FROM labelled_pings JOIN join_weather USING (mmsi, ts, lat, lon)
