-- The last loaded row per listing key in each feed; null keys form one group.
SELECT * FROM (
    SELECT *, 'listing' AS feed FROM listing_feed
    QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY SourceFile DESC, SourceLine DESC) = 1
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
    QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY SourceFile DESC, SourceLine DESC) = 1)
