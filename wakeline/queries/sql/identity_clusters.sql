-- uses: clean_pings
WITH RECURSIVE identifiers AS (
    SELECT DISTINCT mmsi, unnest(['imo', 'call_sign']) AS kind,
        translate(trim(unnest([imo, call_sign]), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS value
    FROM clean_pings
),
telling AS (
    SELECT * FROM identifiers
    WHERE value != '' AND (kind, value) != ('imo', 'IMO0000000')
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 10
),
links AS MATERIALIZED (SELECT a.mmsi AS member, b.mmsi AS other FROM telling a JOIN telling b USING (kind, value)),
reach AS (
    SELECT mmsi, mmsi AS member FROM identifiers UNION SELECT mmsi, other FROM reach JOIN links USING (member)
)
SELECT mmsi, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY mmsi
