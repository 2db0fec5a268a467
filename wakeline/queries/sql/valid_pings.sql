-- uses: raw_pings
SELECT * FROM raw_pings
WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
