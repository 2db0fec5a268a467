-- uses: join_weather
SELECT * EXCLUDE (cell_y, cell_x) FROM join_weather WHERE wind_kmh >= 50 OR visibility_m < 1000
