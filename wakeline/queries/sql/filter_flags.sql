-- uses: flag_positions
SELECT 'all' AS view_name, * FROM flag_positions
UNION ALL
SELECT 'open_water_trade', * FROM flag_positions
WHERE vessel_type BETWEEN 70 AND 89 AND anomaly_type IN ('going_dark', 'loitering') AND NOT near_port
UNION ALL
SELECT 'near_port', * FROM flag_positions WHERE near_port
