-- uses: going_dark, join_weather
SELECT mmsi, ts, lat, lon, end_ts, gap_s, wind_kmh, visibility_m,
    CASE WHEN wind_kmh >= 50 OR visibility_m < 1000 THEN 'low'
        WHEN wind_kmh IS NULL OR visibility_m IS NULL THEN 'unknown' ELSE 'high' END AS suspicion
FROM going_dark JOIN join_weather USING (mmsi, ts, lat, lon)
