-- uses: valid_pings
WITH marked AS (
    SELECT mmsi, ts, date_diff('second', lag(ts) OVER (PARTITION BY mmsi ORDER BY ts), ts) > 7200 AS starts
    FROM (SELECT DISTINCT mmsi, ts, lat, lon FROM valid_pings WHERE file_date = ts::DATE)
)
SELECT mmsi, min(ts) AS ts, max(ts) AS end_ts, date_diff('second', min(ts), max(ts)) AS duration_s, count(*) AS pings
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mmsi ORDER BY ts) AS session_no FROM marked)
GROUP BY mmsi, session_no
