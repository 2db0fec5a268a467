-- uses: track_segments, clean_pings
WITH placed AS (
    SELECT mmsi, ts, lat, lon, end_ts, elapsed_s AS gap_s, vessel_type,
        row_number() OVER (PARTITION BY vessel_type ORDER BY elapsed_s)
            = (99 * count(*) OVER (PARTITION BY vessel_type) + 99) // 100 AS at_percentile
    FROM track_segments JOIN clean_pings USING (mmsi, ts, lat, lon)
    WHERE elapsed_s > 0
)
SELECT * EXCLUDE (at_percentile),
    greatest(1800, max(gap_s) FILTER (at_percentile) OVER (PARTITION BY vessel_type)) AS threshold_s
FROM placed
QUALIFY gap_s > threshold_s
