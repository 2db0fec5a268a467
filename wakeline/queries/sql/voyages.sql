-- uses: visit_spans, labelled_steps
WITH spans AS (
    SELECT mmsi, row_number() OVER arrivals AS voyage_no, port_id AS from_port_id,
        lead(port_id) OVER arrivals AS to_port_id, end_ts AS depart_ts, lead(ts) OVER arrivals AS arrive_ts,
        range(last_no, lead(first_no) OVER arrivals) AS ping_nos
    FROM visit_spans
    WHERE arrived
    WINDOW arrivals AS (PARTITION BY mmsi ORDER BY visit_no)
)
SELECT mmsi, voyage_no, from_port_id, to_port_id, depart_ts, arrive_ts, sum(km) AS sailed_km,
    count(*) FILTER (elapsed_s > 7200) AS gaps, count(*) FILTER (impossible) AS impossible_moves
FROM (SELECT *, unnest(ping_nos) AS ping_no FROM spans) JOIN labelled_steps USING (mmsi, ping_no)
GROUP BY ALL
