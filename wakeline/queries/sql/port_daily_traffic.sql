-- uses: port_visits
WITH stay_days AS (
    SELECT *, unnest(generate_series(ts::DATE, end_ts::DATE, INTERVAL 1 DAY)) AS day FROM port_visits WHERE arrived
),
occupancy AS (
    SELECT port_id, day, instant, count(DISTINCT mmsi) AS present
    FROM (SELECT DISTINCT port_id, day, greatest(ts, day) AS instant FROM stay_days) JOIN stay_days USING (port_id, day)
    WHERE instant BETWEEN ts AND end_ts
    GROUP BY ALL
)
SELECT port_id, day::DATE AS traffic_date, count(*) FILTER (ts >= day) AS arrivals, count(DISTINCT mmsi) AS vessels,
    sum(date_diff('second', greatest(ts, day), least(end_ts, day + INTERVAL 1 DAY)))::BIGINT AS stay_s, peak_vessels
FROM stay_days JOIN (SELECT port_id, day, max(present) AS peak_vessels FROM occupancy GROUP BY ALL) USING (port_id, day)
GROUP BY ALL
