-- uses: ping_cells
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS value_rank,
    value_text,
    CASE WHEN value_text IS NULL THEN 'null' WHEN column_name IN ('vessel_type', 'status', 'cargo') THEN 'int'
        ELSE 'string' END AS value_type,
    count(*) AS n
FROM ping_cells
WHERE column_name IN ('vessel_type', 'status', 'cargo', 'transceiver_class', 'imo', 'vessel_name')
GROUP BY column_name, value_text
