-- uses: going_dark, clean_pings
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', ts), end_ts, INTERVAL 1 HOUR)) AS hour_start FROM going_dark
),
heard AS (
    SELECT h.mmsi, h.ts, end_ts, hour_start, count(DISTINCT p.mmsi) AS others
    FROM hours h
    LEFT JOIN clean_pings p ON floor(p.lat) = floor(h.lat) AND floor(p.lon) = floor(h.lon)
        AND date_trunc('hour', p.ts) = hour_start AND p.mmsi != h.mmsi
    WHERE hour_start > h.ts AND hour_start + INTERVAL 1 HOUR <= end_ts
    GROUP BY ALL
)
SELECT mmsi, ts, end_ts, count(*) AS hours_inside, count(*) FILTER (others > 0) AS hours_heard, max(others) AS peak_vessels,
    CASE hours_heard WHEN hours_inside THEN 'full' WHEN 0 THEN 'none' ELSE 'partial' END AS coverage
FROM heard GROUP BY mmsi, ts, end_ts
