-- uses: labelled_steps
-- The possible moves without a gap, with both their ends in kilometres from the Earth's centre.
SELECT *, epoch(ts) AS start_s, epoch(end_ts) AS end_s,
    6371.0088 * cos(radians(lat)) * cos(radians(lon)) AS x,
    6371.0088 * cos(radians(lat)) * sin(radians(lon)) AS y,
    6371.0088 * sin(radians(lat)) AS z,
    6371.0088 * cos(radians(end_lat)) * cos(radians(end_lon)) - x AS dx,
    6371.0088 * cos(radians(end_lat)) * sin(radians(end_lon)) - y AS dy,
    6371.0088 * sin(radians(end_lat)) - z AS dz
FROM (SELECT *, lead(near_port) OVER (PARTITION BY mmsi ORDER BY ping_no) AS ends_near_port FROM labelled_steps)
WHERE elapsed_s BETWEEN 1 AND 7200 AND NOT impossible
