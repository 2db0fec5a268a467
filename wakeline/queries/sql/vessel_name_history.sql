-- uses: named_pings
WITH runs AS (
    SELECT mmsi, name, min(ping_no) AS first_no, min(ts) AS valid_from, count(*) AS pings
    FROM (SELECT *, ping_no - row_number() OVER (PARTITION BY mmsi, name ORDER BY ping_no) AS run FROM named_pings)
    GROUP BY mmsi, name, run
)
SELECT mmsi, row_number() OVER versions AS version_no, name AS vessel_name, valid_from,
    lead(valid_from) OVER versions AS valid_to, pings
FROM runs
WINDOW versions AS (PARTITION BY mmsi ORDER BY first_no)
