-- uses: named_pings
WITH vessels AS (
    SELECT mmsi, arg_min(name, ping_no) AS first_name, count(DISTINCT name) AS name_count,
        string_agg(DISTINCT name, '|' ORDER BY name) AS all_names
    FROM named_pings GROUP BY mmsi
)
SELECT mmsi, ts, lat, lon, first_name, name AS second_name, name_count, all_names
FROM named_pings JOIN vessels USING (mmsi)
WHERE name != first_name
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY ping_no) = 1
