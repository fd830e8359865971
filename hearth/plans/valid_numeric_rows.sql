-- Rows with a positive price and area and non-negative days, bedrooms and bathrooms.
WITH stacked AS (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
)
SELECT * FROM stacked
WHERE CASE WHEN feed = 'sold' THEN ClosePrice ELSE ListPrice END > 0 AND LivingArea > 0
  AND DaysOnMarket >= 0 AND BedroomsTotal >= 0 AND BathroomsTotalInteger >= 0
