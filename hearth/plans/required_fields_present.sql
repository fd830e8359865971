-- Rows holding every field their feed requires.
WITH stacked AS (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
)
SELECT * FROM stacked
WHERE ListingKey IS NOT NULL AND City IS NOT NULL
  AND ((feed = 'sold' AND ClosePrice IS NOT NULL AND CloseDate IS NOT NULL)
       OR (feed = 'listing' AND ListPrice IS NOT NULL))
