-- uses: rule_events, going_dark_weather
-- The flagged events without their wording.
SELECT e.*, suspicion
FROM rule_events e LEFT JOIN going_dark_weather g ON anomaly_type = 'going_dark' AND g.mmsi = e.mmsi AND g.ts = e.ts
