-- uses: rule_events
SELECT anomaly_type, count(*) AS flags, flags / sum(flags) OVER () AS share FROM rule_events GROUP BY anomaly_type
