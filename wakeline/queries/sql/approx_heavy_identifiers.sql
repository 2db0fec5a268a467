-- uses: ping_cells
SELECT column_name, value_text, count(*) AS estimated_rows
FROM ping_cells
WHERE column_name IN ('mmsi', 'imo', 'call_sign', 'vessel_name') AND value_text IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 0.002 * (SELECT count(*) FROM ais_pings)
