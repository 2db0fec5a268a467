-- uses: raw_pings
SELECT *,
    coalesce(sog = 102.3, false) AS sog_sentinel,
    coalesce(cog = 360, false) AS cog_sentinel,
    coalesce(heading = 511, false) AS heading_sentinel
FROM raw_pings
