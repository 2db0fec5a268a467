-- uses: track_segments, join_weather
SELECT
    CASE WHEN wind_kmh IS NULL THEN 'unknown' WHEN wind_kmh >= 50 THEN 'high' WHEN wind_kmh >= 25 THEN 'fresh'
        ELSE 'light' END AS wind_band,
    CASE WHEN visibility_m IS NULL THEN 'unknown' WHEN visibility_m >= 10000 THEN 'good'
        WHEN visibility_m >= 1000 THEN 'moderate' ELSE 'low' END AS visibility_band,
    count(*) AS segments, count(*) FILTER (elapsed_s > 7200) AS gaps, gaps / segments AS gap_rate
FROM track_segments JOIN join_weather USING (mmsi, ts, lat, lon)
GROUP BY wind_band, visibility_band
