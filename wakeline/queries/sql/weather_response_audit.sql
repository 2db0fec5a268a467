-- uses: weather_answers
SELECT response_id, variable_name, endpoint, http_status, unit,
    len(readings)::INT AS hours_total,
    len([r FOR r IN readings IF json_type(r) != 'NULL'])::INT AS hours_filled,
    hours_filled > 0 AS populated,
    coalesce(array_to_string([coalesce(t, 'null') FOR t IN times[:3]], ','), '') AS first_times,
    coalesce(array_to_string(
        [coalesce(printf('%.1f', try_cast(r::VARCHAR AS DOUBLE)), r::VARCHAR, 'null') FOR r IN readings[:6]], ','
    ), '') AS first_values,
    len(times) > 0 AND len([t FOR t IN times IF starts_with(t, request_date::VARCHAR)]) = len(times) AS on_requested_day
FROM weather_answers
