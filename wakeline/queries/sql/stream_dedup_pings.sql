-- uses: valid_pings
SELECT mmsi, ts, lat, lon, file_date,
    nullif(sog, 102.3) AS sog, nullif(cog, 360) AS cog, nullif(heading, 511) AS heading, vessel_name
FROM valid_pings p
QUALIFY row_number() OVER (
    PARTITION BY mmsi, ts, lat, lon
    ORDER BY file_date, p.sog NULLS FIRST, p.cog NULLS FIRST, p.heading NULLS FIRST, vessel_name NULLS FIRST
) = 1
