-- uses: raw_pings
SELECT mmsi, ts, lat, lon, file_date,
    concat_ws(',',
        if(mmsi IS NULL, 'mmsi_present', NULL),
        if(ts IS NULL, 'ts_present', NULL),
        if(lat BETWEEN -90 AND 90, NULL, 'lat_in_range'),
        if(lon BETWEEN -180 AND 180, NULL, 'lon_in_range')
    ) AS failed_rules
FROM raw_pings
WHERE failed_rules != ''
