-- uses: raw_pings, validate_pings, clean_pings
WITH received AS (SELECT file_date, count(*) AS read FROM raw_pings GROUP BY ALL),
failed AS (
    SELECT file_date, count(*) AS invalid,
        count(*) FILTER (contains(failed_rules, 'mmsi_present')) AS mmsi_present,
        count(*) FILTER (contains(failed_rules, 'ts_present')) AS ts_present,
        count(*) FILTER (contains(failed_rules, 'lat_in_range')) AS lat_in_range,
        count(*) FILTER (contains(failed_rules, 'lon_in_range')) AS lon_in_range
    FROM validate_pings GROUP BY ALL
), kept AS (
    SELECT file_date, count(*) AS stored, count(nullif(COLUMNS('_sentinel$|_unreliable$|_missing$'), false))
    FROM clean_pings GROUP BY file_date
), counts AS (
    SELECT file_date, coalesce(COLUMNS(* EXCLUDE file_date), 0)
    FROM (FROM received LEFT JOIN failed USING (file_date) LEFT JOIN kept USING (file_date))
)
UNPIVOT (SELECT *, read - invalid - stored AS duplicates FROM counts)
ON COLUMNS(* EXCLUDE file_date) INTO NAME measure VALUE n
