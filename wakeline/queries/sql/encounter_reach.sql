-- uses: ship_to_ship, dark_rendezvous, identity_inconsistency
WITH RECURSIVE meetings AS (SELECT mmsi_a, mmsi_b FROM ship_to_ship UNION SELECT mmsi_a, mmsi_b FROM dark_rendezvous),
links AS MATERIALIZED (SELECT mmsi_a AS mmsi, mmsi_b AS partner FROM meetings UNION SELECT mmsi_b, mmsi_a FROM meetings),
walks AS (
    SELECT mmsi, 0 AS hops, mmsi AS source_mmsi FROM identity_inconsistency
    UNION
    SELECT partner, hops + 1, source_mmsi FROM walks JOIN links USING (mmsi)
    WHERE hops < (SELECT count(DISTINCT mmsi) FROM links)
)
SELECT *, (SELECT count(*) FROM links WHERE links.mmsi = shortest.mmsi) AS partners
FROM (SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY hops, source_mmsi) = 1) shortest
