-- uses: track_segments
SELECT * FROM track_segments WHERE km >= 1 AND km / 1.852 * 3600 > 60 * elapsed_s
