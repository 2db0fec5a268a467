-- uses: raw_pings
WITH keys AS (
    SELECT file_date, (mmsi, ts, lat, lon) AS key, count(*) AS copies, count(DISTINCT p) AS versions
    FROM raw_pings p GROUP BY ALL
)
SELECT file_date, sum(copies)::BIGINT AS row_count,
    sum(copies - versions)::BIGINT AS exact_copies,
    sum(copies - 1)::BIGINT AS key_copies,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    count(*) FILTER (sending > 1) AS resent_keys
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY file_date) AS sending FROM keys)
GROUP BY ALL
