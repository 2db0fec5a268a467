-- uses: raw_pings, validate_pings, going_dark
SELECT ping_date, reports, coalesce(invalid, 0) AS invalid, coalesce(gaps, 0) AS gaps, farthest_dark_km
FROM (SELECT ts::DATE AS ping_date, count(*) AS reports FROM raw_pings WHERE ts IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT ts::DATE AS ping_date, count(*) AS invalid FROM validate_pings GROUP BY ALL) USING (ping_date)
LEFT JOIN (SELECT ts::DATE AS ping_date, count(*) AS gaps, max(km) AS farthest_dark_km FROM going_dark GROUP BY ALL)
    USING (ping_date)
