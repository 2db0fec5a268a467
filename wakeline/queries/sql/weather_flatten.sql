-- uses: weather_answers
SELECT response_id, variable_name, (place - 1)::INT AS entry_no, endpoint, latitude, longitude,
    if(length(times[place]) = 16, try_strptime(times[place], '%Y-%m-%dT%H:%M'), NULL) AS hour_ts,
    if(json_type(readings[place]) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(readings[place] AS DOUBLE), NULL) AS reading
FROM (SELECT *, generate_subscripts(times, 1) AS place FROM weather_answers WHERE http_status = 200)
