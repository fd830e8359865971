-- Both feeds numbered in load order, listings first.
SELECT * EXCLUDE (feed_rank), CAST(row_number() OVER (ORDER BY feed_rank, SourceFile, SourceLine) AS BIGINT) AS load_rank
FROM (SELECT *, 1 AS feed_rank FROM listing_feed UNION ALL BY NAME SELECT *, 2 AS feed_rank FROM sold_feed)
