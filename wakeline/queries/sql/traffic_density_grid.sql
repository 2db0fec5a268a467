-- uses: clean_pings, rule_events
WITH levels AS (
    SELECT mmsi, lat, lon, coalesce(events, 0) AS events, unnest([4, 1, 0.25, 0.0625])::DOUBLE AS cell_deg
    FROM clean_pings
    LEFT JOIN (SELECT mmsi, ts, lat, lon, count(*) AS events FROM rule_events GROUP BY ALL) USING (mmsi, ts, lat, lon)
)
SELECT cell_deg, floor(lat / cell_deg)::INT AS cell_y, floor(lon / cell_deg)::INT AS cell_x,
    count(*) AS pings, count(DISTINCT mmsi) AS vessels, sum(events)::BIGINT AS flags,
    1000 * flags / pings AS flags_per_1000_pings
FROM levels GROUP BY cell_deg, cell_y, cell_x
