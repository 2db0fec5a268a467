-- uses: clean_pings
SELECT * EXCLUDE (sog_sentinel, cog_sentinel, heading_sentinel, status_missing, draft_missing, cargo_missing)
FROM clean_pings
WHERE NOT (sog_sentinel OR cog_sentinel OR heading_sentinel)
