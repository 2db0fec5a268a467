-- uses: labelled_steps
SELECT mmsi, ts::DATE AS activity_date, count(*) AS pings, avg(sog) AS mean_sog, max(sog) AS max_sog,
    count(*) FILTER (near_port) / count(*) AS port_share,
    count(*) FILTER (NOT near_port AND sog <= 0.5) / count(*) AS idle_share,
    coalesce(sum(km) FILTER (NOT impossible), 0) AS sailed_km, max(elapsed_s) AS longest_step_s
FROM labelled_steps GROUP BY ALL
