-- uses: loitering
SELECT a.mmsi AS mmsi_a, a.ts AS ts_a, b.mmsi AS mmsi_b, b.ts AS ts_b,
    greatest(a.ts, b.ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end,
    date_diff('second', overlap_start, overlap_end) AS overlap_s,
    2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km,
    a.lat, a.lon
FROM loitering a JOIN loitering b ON a.mmsi < b.mmsi
WHERE overlap_s >= 3600 AND km <= 0.5
