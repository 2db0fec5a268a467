-- uses: valid_pings
WITH uses AS (
    SELECT mmsi, translate(trim(vessel_name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name,
        min(ts) AS first_ts
    FROM valid_pings WHERE name != '' GROUP BY ALL
)
SELECT mmsi, name AS vessel_name, row_number() OVER names AS name_no, first_ts, lag(name) OVER names AS previous_name
FROM uses
WINDOW names AS (PARTITION BY mmsi ORDER BY first_ts, name)
QUALIFY name_no > 1
