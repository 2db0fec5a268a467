-- uses: mmsi_handovers
WITH RECURSIVE links AS MATERIALIZED (FROM mmsi_handovers),
chained (mmsi, first_mmsi, mmsi_no) AS (
    SELECT old_mmsi, old_mmsi, 1::BIGINT FROM links WHERE old_mmsi NOT IN (SELECT new_mmsi FROM links)
    UNION ALL
    SELECT new_mmsi, first_mmsi, mmsi_no + 1 FROM chained JOIN links ON old_mmsi = mmsi
)
SELECT mmsi, first_mmsi, arg_max(mmsi, mmsi_no) OVER (PARTITION BY first_mmsi) AS last_mmsi, mmsi_no,
    count(*) OVER (PARTITION BY first_mmsi) AS mmsi_count, taken.end_ts AS taken_up_at, given.ts AS given_up_at
FROM chained LEFT JOIN links taken ON taken.new_mmsi = mmsi LEFT JOIN links given ON given.old_mmsi = mmsi
