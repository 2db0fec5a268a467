-- uses: track_segments, speed_inconsistency
WITH frames AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 10 MINUTE, ts), end_ts, INTERVAL 10 MINUTE)) AS frame_ts
    FROM track_segments ANTI JOIN speed_inconsistency USING (mmsi, ts, lat, lon)
    WHERE elapsed_s BETWEEN 1 AND 7200
),
aged AS (SELECT *, date_diff('second', ts, frame_ts) AS age_s FROM frames WHERE frame_ts >= ts)
SELECT mmsi, frame_ts, lat + age_s / elapsed_s * (end_lat - lat) AS lat,
    (lon + age_s / elapsed_s * ((end_lon - lon + 540) % 360 - 180) + 540) % 360 - 180 AS lon, age_s
FROM aged
