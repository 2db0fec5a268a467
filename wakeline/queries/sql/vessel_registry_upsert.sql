-- uses: valid_pings
SELECT mmsi,
    last(vessel_name ORDER BY ts, vessel_name) FILTER (trim(vessel_name, ' ') != '') AS vessel_name,
    last(imo ORDER BY ts, imo) FILTER (trim(imo, ' ') != '' AND imo != 'IMO0000000') AS imo,
    last(call_sign ORDER BY ts, call_sign) FILTER (trim(call_sign, ' ') != '') AS call_sign,
    last(vessel_type ORDER BY ts, vessel_type) FILTER (vessel_type IS NOT NULL) AS vessel_type,
    last(length ORDER BY ts, length) FILTER (length IS NOT NULL) AS length,
    last(width ORDER BY ts, width) FILTER (width IS NOT NULL) AS width,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM valid_pings GROUP BY mmsi
