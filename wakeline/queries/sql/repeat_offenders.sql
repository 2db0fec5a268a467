-- uses: rule_events
WITH dated AS (
    SELECT *, ts::DATE AS day, day - (dense_rank() OVER (PARTITION BY mmsi ORDER BY day))::INT AS streak FROM rule_events
),
vessels AS (
    SELECT mmsi, count(*) AS flags, count(DISTINCT anomaly_type)::INT AS type_count, count(DISTINCT day) AS flagged_days,
        max(streak_days) AS longest_streak, max(day) AS last_date
    FROM (SELECT *, count(DISTINCT day) OVER (PARTITION BY mmsi, streak) AS streak_days FROM dated)
    GROUP BY mmsi
    HAVING flagged_days >= 2
)
SELECT mmsi, row_number() OVER (ORDER BY type_count DESC, flagged_days DESC, flags DESC, mmsi) AS watch_rank,
    * EXCLUDE (mmsi)
FROM vessels
