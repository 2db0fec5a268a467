-- uses: track_segments, clean_pings
WITH compared AS (
    SELECT s.mmsi, abs(implied_kn - (a.sog + b.sog) / 2) AS error_kn
    FROM track_segments s
    JOIN clean_pings a USING (mmsi, ts, lat, lon)
    JOIN clean_pings b ON b.mmsi = s.mmsi AND b.ts = end_ts AND b.lat = end_lat AND b.lon = end_lon
    WHERE elapsed_s BETWEEN 60 AND 1800 AND error_kn IS NOT NULL
)
SELECT mmsi, count(*) AS segments, count(*) FILTER (error_kn > 5) AS mismatches, mismatches / segments AS mismatch_share,
    avg(error_kn) AS mean_error_kn, max(error_kn) AS max_error_kn
FROM compared GROUP BY mmsi
