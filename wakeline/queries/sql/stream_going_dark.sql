-- uses: going_dark, clean_pings
SELECT mmsi, ts, lat, lon, end_ts, gap_s, 'closed' AS alert_state FROM going_dark
UNION ALL
SELECT mmsi, ts, lat, lon, NULL, date_diff('second', ts, max(ts) OVER ()) AS silent_s, 'open' FROM clean_pings
QUALIFY silent_s > 7200 AND row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC, lat DESC, lon DESC) = 1
