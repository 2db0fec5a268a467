-- uses: null_counts
SELECT *, 100 * null_count / (SELECT count(*) FROM ais_pings) AS null_pct FROM null_counts WHERE null_count > 0
