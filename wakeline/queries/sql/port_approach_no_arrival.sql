-- uses: visit_spans, labelled_steps
WITH steps_around AS (SELECT *, unnest(range(first_no - 1, last_no + 1)) AS ping_no FROM visit_spans WHERE min_sog > 0.5)
SELECT mmsi, v.ts, max(lat) FILTER (ping_no = first_no) AS lat, max(lon) FILTER (ping_no = first_no) AS lon,
    v.end_ts, v.port_id, max(port_name) FILTER (ping_no = first_no) AS port_name, pings, closest_km
FROM steps_around v JOIN labelled_steps USING (mmsi, ping_no)
GROUP BY mmsi, visit_no, v.ts, v.end_ts, v.port_id, pings, closest_km
HAVING count(*) FILTER (elapsed_s <= 7200) = pings + 1
