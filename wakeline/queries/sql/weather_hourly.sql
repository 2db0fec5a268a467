-- uses: weather_flatten, weather_response_audit
WITH latest AS (
    SELECT floor(f.latitude / 0.25)::INT AS cell_y, floor(f.longitude / 0.25)::INT AS cell_x, hour_ts, variable_name, reading
    FROM weather_flatten f
    JOIN weather_response_audit USING (response_id, variable_name)
    JOIN weather_responses USING (response_id)
    WHERE on_requested_day AND hour_ts IS NOT NULL AND reading IS NOT NULL
        AND (variable_name, f.endpoint) IN (('windspeed_10m', 'archive'), ('visibility', 'historical_forecast'))
    QUALIFY row_number() OVER (
        PARTITION BY cell_y, cell_x, hour_ts, variable_name ORDER BY fetched_at DESC, response_id DESC, entry_no DESC
    ) = 1
)
SELECT cell_y, cell_x, hour_ts,
    max(reading) FILTER (variable_name = 'windspeed_10m') AS wind_kmh,
    max(reading) FILTER (variable_name = 'visibility') AS visibility_m
FROM latest GROUP BY ALL
