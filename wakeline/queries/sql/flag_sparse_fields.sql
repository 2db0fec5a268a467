-- uses: raw_pings
SELECT *, status IS NULL AS status_missing, draft IS NULL AS draft_missing, cargo IS NULL AS cargo_missing
FROM raw_pings
