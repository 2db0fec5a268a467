-- uses: rule_events
SELECT grouping(flag_date, anomaly_type, vessel_type, near_port)::INT AS totals_code,
    flag_date, anomaly_type, vessel_type, near_port,
    count(*) AS flags, count(DISTINCT mmsi) AS vessels, flags / (SELECT count(*) FROM rule_events) AS share
FROM (SELECT *, ts::DATE AS flag_date FROM rule_events)
GROUP BY CUBE (flag_date, anomaly_type, vessel_type, near_port)
HAVING flags > 0
