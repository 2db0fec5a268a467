-- uses: weather_response_audit
SELECT response_id, variable_name, endpoint, http_status, unit, first_times, first_values FROM weather_response_audit
