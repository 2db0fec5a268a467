-- uses: raw_pings
SELECT *, coalesce(imo = 'IMO0000000', true) AS imo_unreliable FROM raw_pings
