-- Residential rows of each feed, labelled by feed.
SELECT * FROM (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed)
WHERE PropertyType = 'Residential'
