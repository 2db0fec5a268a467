-- uses: ping_weather_keys, weather_hourly
SELECT * FROM ping_weather_keys LEFT JOIN weather_hourly USING (cell_y, cell_x, hour_ts)
