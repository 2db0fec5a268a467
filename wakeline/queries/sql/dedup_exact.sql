-- uses: raw_pings
SELECT * EXCLUDE (file_date), count(*) AS copies, min(file_date) AS first_file_date FROM raw_pings GROUP BY ALL
