-- uses: clean_pings
WITH banded AS (
    SELECT mmsi, ts, floor(lat / 0.25) AS y, floor(lon / 0.25) AS x, ts < '2024-01-17' AS learned,
        CASE WHEN sog <= 0.5 THEN 0 WHEN sog <= 5 THEN 1 WHEN sog <= 10 THEN 2 WHEN sog <= 15 THEN 3
            WHEN sog <= 20 THEN 4 ELSE 5 END AS band
    FROM clean_pings WHERE sog IS NOT NULL
),
scored AS (
    SELECT *, count(*) FILTER (learned) OVER (PARTITION BY y, x) AS n,
        ln((n + 6) / (count(*) FILTER (learned) OVER (PARTITION BY y, x, band) + 1)) AS surprise
    FROM banded
)
SELECT mmsi, ts::DATE AS activity_date, count(*) AS pings, count(*) FILTER (n = 0) AS unseen_pings,
    avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM scored WHERE NOT learned GROUP BY ALL
