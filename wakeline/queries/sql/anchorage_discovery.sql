-- uses: labelled_pings
WITH RECURSIVE presence AS (
    SELECT DISTINCT floor(lat * 16)::INT AS y, floor(if(lon = 180, -180, lon) * 16)::INT AS x, mmsi
    FROM labelled_pings WHERE sog <= 0.5 AND NOT near_port
),
busy AS MATERIALIZED (SELECT y, x, count(*) AS vessels FROM presence GROUP BY ALL HAVING vessels >= 2),
reach AS (
    SELECT y AS cell_y, x AS cell_x, vessels AS cell_vessels, y, x FROM busy
    UNION
    SELECT cell_y, cell_x, cell_vessels, b.y, b.x
    FROM reach r JOIN busy b ON abs(b.y - r.y) <= 1 AND abs(b.x - r.x) IN (0, 1, 5759)
)
SELECT cell_y, cell_x, cell_vessels, min(y) AS area_y, first(x ORDER BY y, x) AS area_x,
    count(DISTINCT (y, x)) AS area_cells, count(DISTINCT mmsi) AS area_vessels
FROM reach JOIN presence USING (y, x)
GROUP BY ALL
