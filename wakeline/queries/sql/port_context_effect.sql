-- uses: loitering_by_setting
SELECT setting, count(mmsi) AS flags, count(DISTINCT mmsi) AS vessels,
    coalesce(sum(duration_s), 0)::BIGINT AS total_duration_s,
    1 - flags / (SELECT nullif(count(*), 0) FROM loitering_by_setting WHERE setting = 'none') AS reduction
FROM (VALUES ('none'), ('flat'), ('tiered')) settings(setting) LEFT JOIN loitering_by_setting USING (setting)
GROUP BY setting
