SELECT mmsi, activity_date, last(verdict ORDER BY reviewed_at, review_id) AS label
FROM vessel_reviews WHERE verdict IN ('suspicious', 'benign') GROUP BY ALL
