-- uses: labelled_pings, port_proximity_flat
-- Loitering with ports ignored, with a flat radius and with tiered radii.
WITH judged AS (
    SELECT mmsi, ts, lat, lon, ping_no, unnest(['none', 'flat', 'tiered']) AS setting,
        sog <= 0.5 AND NOT unnest([false, flat_ports IS NOT NULL, near_port]) AS idle
    FROM labelled_pings
    LEFT JOIN (SELECT mmsi, ts, lat, lon, count(*) AS flat_ports FROM port_proximity_flat GROUP BY ALL)
        USING (mmsi, ts, lat, lon)
    WHERE sog IS NOT NULL
),
marked AS (
    SELECT *, NOT idle OR ts - lag(ts) OVER (PARTITION BY setting, mmsi ORDER BY ping_no) > INTERVAL 7200 SECOND AS breaks
    FROM judged
),
numbered AS (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY setting, mmsi ORDER BY ping_no) AS run FROM marked)
SELECT setting, mmsi, min(ts) AS ts, arg_min(lat, ping_no) AS lat, arg_min(lon, ping_no) AS lon, max(ts) AS end_ts,
    date_diff('second', min(ts), max(ts)) AS duration_s, count(*) AS pings
FROM numbered
WHERE idle
GROUP BY setting, mmsi, run
HAVING pings >= 3 AND duration_s >= 7200
