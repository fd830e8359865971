-- Rows after the first of their listing key in load order, per feed.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, ListingKey ORDER BY SourceFile, SourceLine) AS rn
    FROM (SELECT *, 'listing' AS feed FROM listing_feed
          UNION ALL BY NAME SELECT *, 'sold' AS feed FROM sold_feed))
WHERE rn > 1
