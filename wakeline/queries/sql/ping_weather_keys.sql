-- uses: clean_pings
SELECT mmsi, ts, lat, lon, floor(lat / 0.25)::INT AS cell_y, floor(lon / 0.25)::INT AS cell_x,
    date_trunc('hour', ts + INTERVAL 30 MINUTE) AS hour_ts
FROM clean_pings
