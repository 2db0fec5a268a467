-- uses: track_segments
SELECT mmsi, ts, lat, lon, end_ts, end_lat, end_lon, elapsed_s AS gap_s, km FROM track_segments WHERE elapsed_s > 7200
