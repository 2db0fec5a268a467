-- uses: raw_pings
SELECT * REPLACE (nullif(sog, 102.3) AS sog, nullif(cog, 360) AS cog, nullif(heading, 511) AS heading) FROM raw_pings
