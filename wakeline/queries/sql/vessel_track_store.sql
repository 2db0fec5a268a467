-- uses: flag_incidents, labelled_pings
SELECT mmsi, i.ts AS incident_ts, ping_no,
    CASE WHEN p.ts < i.ts THEN 'before' WHEN p.ts > i.end_ts THEN 'after' ELSE 'during' END AS phase,
    p.ts, lat, lon, sog, cog, vessel_name
FROM flag_incidents i JOIN labelled_pings p USING (mmsi)
WHERE p.ts BETWEEN i.ts - INTERVAL 7200 SECOND AND i.end_ts + INTERVAL 7200 SECOND
