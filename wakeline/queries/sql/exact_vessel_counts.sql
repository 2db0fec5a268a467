-- uses: valid_pings
SELECT floor(lat) AS cell_y, floor(lon) AS cell_x, period, count(DISTINCT mmsi) AS vessels
FROM (SELECT *, unnest([ts::DATE::VARCHAR, 'all']) AS period FROM valid_pings) GROUP BY ALL
