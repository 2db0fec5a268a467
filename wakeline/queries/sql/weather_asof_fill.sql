-- uses: weather_keys, weather_hourly
WITH recent AS (
    SELECT k.cell_y, k.cell_x, k.hour_ts, wind_kmh, visibility_m, date_sub('hour', w.hour_ts, k.hour_ts)::INT AS age_h
    FROM weather_keys k
    LEFT JOIN weather_hourly w
        ON w.cell_y = k.cell_y AND w.cell_x = k.cell_x AND w.hour_ts BETWEEN k.hour_ts - INTERVAL 3 HOUR AND k.hour_ts
)
SELECT cell_y, cell_x, hour_ts,
    arg_min(wind_kmh, age_h) AS wind_kmh, min(age_h) FILTER (wind_kmh IS NOT NULL) AS wind_age_h,
    arg_min(visibility_m, age_h) AS visibility_m, min(age_h) FILTER (visibility_m IS NOT NULL) AS visibility_age_h
FROM recent GROUP BY ALL
