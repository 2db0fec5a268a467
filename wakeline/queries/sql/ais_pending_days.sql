SELECT day::DATE AS file_date,
    strftime(day, '%Y/AIS_%Y_%m_%d.zip') AS archive_path,
    strftime(day, 'AIS_%Y_%m_%d.csv') AS csv_name,
    count(p.file_date) AS rows_loaded,
    count(p.file_date) = 0 AS pending
FROM generate_series(DATE '2023-12-25', DATE '2024-01-31', INTERVAL 1 DAY) days(day)
LEFT JOIN ais_pings p ON p.file_date = day::DATE
GROUP BY day
