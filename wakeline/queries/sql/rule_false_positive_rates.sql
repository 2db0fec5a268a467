-- uses: rule_events, vessel_day_labels
SELECT anomaly_type, near_port, count(*) AS flagged_days, count(label) AS labelled_days,
    count(*) FILTER (label = 'benign') AS benign_days, benign_days / nullif(labelled_days, 0) AS false_positive_rate
FROM (SELECT DISTINCT anomaly_type, near_port, mmsi, ts::DATE AS activity_date FROM rule_events)
LEFT JOIN vessel_day_labels USING (mmsi, activity_date)
GROUP BY anomaly_type, near_port
