-- uses: ping_weather_keys
SELECT cell_y, cell_x, hour_ts, hour_ts::DATE AS request_date,
    (cell_y::DOUBLE + 0.5) * 0.25 AS latitude, (cell_x::DOUBLE + 0.5) * 0.25 AS longitude, count(*) AS pings
FROM ping_weather_keys GROUP BY ALL
