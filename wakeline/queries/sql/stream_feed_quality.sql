-- uses: raw_pings
SELECT date_trunc('hour', ts) AS window_start, count(*) AS row_count,
    count(*) FILTER (file_date > ts::DATE) AS late_rows,
    count(*) - count(*) FILTER (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS bad_positions,
    count(*) FILTER (sog = 102.3) AS sog_sentinels,
    count(*) FILTER (cog = 360) AS cog_sentinels,
    count(*) FILTER (heading = 511) AS heading_sentinels
FROM raw_pings WHERE ts IS NOT NULL GROUP BY ALL
