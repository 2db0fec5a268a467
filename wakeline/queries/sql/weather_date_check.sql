-- uses: weather_response_audit
SELECT response_id, variable_name, a.endpoint, a.http_status, request_date, on_requested_day
FROM weather_response_audit a JOIN weather_responses USING (response_id)
