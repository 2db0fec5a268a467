-- uses: weather_response_audit
WITH graded AS (
    SELECT *, http_status = 200 AND populated AS has_values, has_values AND on_requested_day AS good
    FROM weather_response_audit
)
SELECT endpoint, variable_name, count(*) AS responses,
    count(*) FILTER (http_status = 200) AS answered,
    count(*) FILTER (has_values) AS populated,
    count(*) FILTER (good) AS confirmed,
    count(*) FILTER (has_values) - confirmed AS false_successes,
    coalesce(sum(hours_filled) FILTER (good), 0)::BIGINT AS hours_filled,
    coalesce(sum(hours_total) FILTER (good), 0)::BIGINT AS hours_total,
    confirmed > 0 AS viable
FROM graded
GROUP BY endpoint, variable_name
