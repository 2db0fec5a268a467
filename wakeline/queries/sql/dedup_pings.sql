-- uses: raw_pings
SELECT * FROM raw_pings
QUALIFY row_number() OVER (
    PARTITION BY mmsi, ts, lat, lon
    ORDER BY sog, cog, heading, vessel_name, imo, call_sign, vessel_type, status, length, width, draft, cargo,
        transceiver_class, file_date
) = 1
