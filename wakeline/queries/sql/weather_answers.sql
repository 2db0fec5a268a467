-- One row per answer and variable asked for, with the arrays of its body.
WITH asked AS (
    SELECT *, unnest(list_distinct(string_split(variable_list, ','))) AS variable_name,
        if(json_valid(body), body, '{}') AS document
    FROM weather_responses
)
SELECT * EXCLUDE (body, document),
    floor(latitude / 0.25)::INT AS cell_y, floor(longitude / 0.25)::INT AS cell_x,
    coalesce(json_extract_string(document, '/hourly_units/' || variable_name), 'not returned') AS unit,
    json_extract_string(document, '$.hourly.time[*]') AS times,
    coalesce(json_extract(json_extract(document, '/hourly/' || variable_name), '$[*]'), []) AS readings
FROM asked
