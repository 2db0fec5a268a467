-- uses: clean_pings, rule_events
WITH days AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS flag_date FROM clean_pings
),
counted AS (
    SELECT flag_date, count(anomaly_type) AS flags,
        count(*) FILTER (anomaly_type = 'going_dark') AS going_dark,
        count(*) FILTER (anomaly_type = 'loitering') AS loitering,
        count(*) FILTER (anomaly_type = 'speed_inconsistency') AS speed_inconsistency,
        count(*) FILTER (anomaly_type = 'identity_inconsistency') AS identity_inconsistency,
        count(*) FILTER (anomaly_type = 'port_approach_no_arrival') AS port_approach_no_arrival,
        (SELECT count(*) FROM clean_pings p WHERE p.ts::DATE = flag_date) AS pings
    FROM days LEFT JOIN rule_events ON ts::DATE = flag_date
    GROUP BY flag_date
)
SELECT *, 1000 * flags / nullif(pings, 0) AS flags_per_1000_pings, flags / nullif(avg(flags) OVER (), 0) AS vs_mean
FROM counted
