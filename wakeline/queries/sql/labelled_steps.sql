-- uses: labelled_pings, track_segments
-- The labelled pings with the step to the next one.
SELECT *, km >= 1 AND km / 1.852 * 3600 > 60 * elapsed_s AS impossible
FROM labelled_pings LEFT JOIN track_segments USING (mmsi, ts, lat, lon)
