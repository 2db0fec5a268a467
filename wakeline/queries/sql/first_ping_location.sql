-- uses: valid_pings
SELECT mmsi, lat, lon, ts::DATE AS ping_date FROM valid_pings ORDER BY ts, mmsi, lat, lon LIMIT 1
