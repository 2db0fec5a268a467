-- uses: dedup_exact
SELECT coalesce(sum(copies - 1), 0)::BIGINT AS duplicates FROM dedup_exact
