-- uses: rule_events
WITH marked AS (
    SELECT *, ts > INTERVAL 3600 SECOND + max(end_ts) OVER (
        PARTITION BY mmsi ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS starts
    FROM rule_events
)
SELECT mmsi, min(ts) AS ts, max(end_ts) AS end_ts, count(*) AS flags, count(DISTINCT anomaly_type)::INT AS type_count,
    string_agg(DISTINCT anomaly_type, ',' ORDER BY anomaly_type) AS anomaly_types
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mmsi ORDER BY ts) AS incident FROM marked)
GROUP BY mmsi, incident
