-- uses: raw_pings
SELECT * EXCLUDE (file_date) FROM raw_pings ORDER BY ALL LIMIT 5
