-- List price per square foot of every listing row.
SELECT 'listing' AS feed, ListingKey, SourceFile, SourceLine,
       CASE WHEN LivingArea <> 0 THEN ListPrice / LivingArea END AS ListPricePerSqFt
FROM listing_feed
