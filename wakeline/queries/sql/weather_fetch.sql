-- uses: weather_keys, weather_answers, weather_response_audit
WITH requests AS (
    SELECT DISTINCT cell_y, cell_x, request_date, unnest(['windspeed_10m', 'visibility']) AS variable_name,
        unnest(['archive', 'historical_forecast']) AS endpoint, latitude, longitude
    FROM weather_keys
),
answers AS (
    SELECT cell_y, cell_x, request_date, variable_name, a.endpoint, response_id AS answer_id, fetched_at,
        a.http_status = 200 AND populated AND on_requested_day AS good
    FROM weather_answers a JOIN weather_response_audit USING (response_id, variable_name)
)
SELECT r.*, count(answer_id) AS attempts,
    CASE WHEN bool_or(good) THEN 'ok' WHEN count(answer_id) > 0 THEN 'failed' ELSE 'missing' END AS outcome,
    last(answer_id ORDER BY fetched_at, answer_id) FILTER (good) AS response_id
FROM requests r LEFT JOIN answers USING (cell_y, cell_x, request_date, variable_name, endpoint)
GROUP BY ALL
