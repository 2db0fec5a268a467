-- uses: weather_response_audit
SELECT response_id, variable_name, endpoint, http_status, hours_total, hours_filled, populated
FROM weather_response_audit
