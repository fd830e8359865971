-- Listings flagged when the purchase contract predates the listing.
SELECT 'listing' AS feed, ListingKey, SourceFile, SourceLine,
       coalesce(CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) < CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP), false) AS contract_before_listing_flag
FROM listing_feed
