-- Close over original list price, twice, and close price per square foot.
SELECT 'sold' AS feed, ListingKey, SourceFile, SourceLine,
       CASE WHEN OriginalListPrice <> 0 THEN ClosePrice / OriginalListPrice END AS PriceRatio,
       CASE WHEN OriginalListPrice <> 0 THEN ClosePrice / OriginalListPrice END AS CloseToOriginalListRatio,
       CASE WHEN LivingArea <> 0 THEN ClosePrice / LivingArea END AS PricePerSqFt
FROM sold_feed
