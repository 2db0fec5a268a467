-- uses: labelled_steps
WITH gaps AS (SELECT * FROM labelled_steps WHERE elapsed_s > 7200 AND NOT near_port)
SELECT a.mmsi AS mmsi_a, a.ts AS ts_a, b.mmsi AS mmsi_b, b.ts AS ts_b,
    date_diff('second', greatest(a.ts, b.ts), least(a.end_ts, b.end_ts)) AS overlap_s,
    2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS start_km,
    2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(b.end_lat - a.end_lat) / 2), 2)
        + cos(radians(a.end_lat)) * cos(radians(b.end_lat)) * pow(sin(radians(b.end_lon - a.end_lon) / 2), 2)))) AS end_km
FROM gaps a JOIN gaps b ON a.mmsi < b.mmsi
WHERE overlap_s >= 3600 AND start_km <= 10 AND end_km <= 10
