SELECT day::DATE AS file_date,
    strftime(day, '%Y/AIS_%Y_%m_%d.zip') AS archive_path,
    strftime(day, 'AIS_%Y_%m_%d.csv') AS csv_name
FROM (SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS day FROM ais_archives)
