SELECT edition_date, count(*) AS port_count,
    count(*) FILTER (harbor_size = 'Very Small') AS very_small,
    count(*) FILTER (harbor_size = 'Small') AS small,
    count(*) FILTER (harbor_size = 'Medium') AS medium,
    count(*) FILTER (harbor_size = 'Large') AS large,
    count(*) FILTER (harbor_size IS NULL) AS null_sizes,
    count(*) FILTER (regexp_full_match(harbor_size, '[\s\v\x85\p{Z}]*')) AS blank_sizes,
    port_count - very_small - small - medium - large - null_sizes - blank_sizes AS other_sizes,
    port_count = very_small + small + medium + large AS all_recognised
FROM port_editions
GROUP BY edition_date
