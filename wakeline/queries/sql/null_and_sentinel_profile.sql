-- uses: ping_cells
WITH counted AS (
    SELECT file_date, column_name, count(*) AS row_count, count(*) - count(value_text) AS null_count,
        count(*) FILTER (
            column_name || '=' || value_text IN ('sog=102.3', 'cog=360.0', 'heading=511.0', 'imo=IMO0000000')
        ) AS sentinel_count,
        count(*) FILTER (trim(value_text, ' ') = '') AS blank_count
    FROM ping_cells GROUP BY ALL
)
SELECT *, 100 * null_count / row_count AS null_pct, 100 * sentinel_count / row_count AS sentinel_pct,
    lag(null_pct) OVER (PARTITION BY column_name ORDER BY file_date) AS previous_null_pct
FROM counted
