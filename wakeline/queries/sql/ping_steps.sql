-- uses: clean_pings, track_segments
FROM clean_pings LEFT JOIN track_segments USING (mmsi, ts, lat, lon)
