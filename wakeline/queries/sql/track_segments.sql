-- uses: clean_pings
WITH pairs AS (
    SELECT mmsi, ts, lat, lon,
        lead(ts) OVER track AS end_ts, lead(lat) OVER track AS end_lat, lead(lon) OVER track AS end_lon
    FROM clean_pings
    WINDOW track AS (PARTITION BY mmsi ORDER BY ts, lat, lon)
)
SELECT *, date_diff('second', ts, end_ts) AS elapsed_s,
    2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(end_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lon - lon) / 2), 2)))) AS km,
    km / 1.852 * 3600 / nullif(elapsed_s, 0) AS implied_kn
FROM pairs
WHERE end_ts IS NOT NULL
