-- uses: dedup_pings
SELECT * REPLACE (nullif(sog, 102.3) AS sog, nullif(cog, 360) AS cog, nullif(heading, 511) AS heading),
    coalesce(sog = 102.3, false) AS sog_sentinel,
    coalesce(cog = 360, false) AS cog_sentinel,
    coalesce(heading = 511, false) AS heading_sentinel,
    coalesce(imo = 'IMO0000000', true) AS imo_unreliable,
    status IS NULL AS status_missing, draft IS NULL AS draft_missing, cargo IS NULL AS cargo_missing
FROM dedup_pings
WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
