-- uses: labelled_pings
WITH olds AS (FROM labelled_pings QUALIFY ping_no = max(ping_no) OVER (PARTITION BY mmsi)),
news AS (FROM labelled_pings WHERE ping_no = 1),
candidates AS (
    SELECT o.mmsi AS old_mmsi, n.mmsi AS new_mmsi, o.ts, o.lat, o.lon, o.near_port, n.ts AS end_ts,
        date_diff('second', o.ts, n.ts) AS elapsed_s,
        2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(n.lat - o.lat) / 2), 2)
            + cos(radians(o.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - o.lon) / 2), 2)))) AS km
    FROM olds o JOIN news n ON n.ts > o.ts
    WHERE elapsed_s <= 7200 AND km <= 10 AND NOT (km >= 1 AND km / 1.852 * 3600 > 60 * elapsed_s)
        AND NOT coalesce(o.length > 0 AND n.length > 0 AND o.length != n.length, false)
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY old_mmsi ORDER BY km, elapsed_s, new_mmsi) = 1
    AND row_number() OVER (PARTITION BY new_mmsi ORDER BY km, elapsed_s, old_mmsi) = 1
