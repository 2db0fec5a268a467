FROM (
    SELECT count(*) FILTER (sog = 102.3) AS sog,
        count(*) FILTER (cog = 360) AS cog,
        count(*) FILTER (heading = 511) AS heading,
        count(*) FILTER (imo = 'IMO0000000') AS imo
    FROM ais_pings
)
UNPIVOT (sentinel_count FOR column_name IN (COLUMNS(*)))
