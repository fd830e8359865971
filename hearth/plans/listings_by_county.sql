-- Listing measures per county of cleaned listings.
WITH parsed_listing AS (
    SELECT * REPLACE (
        CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP) AS ListingContractDate,
        CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) AS PurchaseContractDate,
        CAST(try_strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP) AS CloseDate)
    FROM listing_feed WHERE PropertyType = 'Residential'
),
latest AS (
    SELECT * FROM parsed_listing
    QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY SourceFile DESC, SourceLine DESC) = 1
),
valid AS (
    SELECT * FROM latest
    WHERE ListingKey IS NOT NULL AND ListPrice IS NOT NULL AND City IS NOT NULL
      AND LivingArea IS NOT NULL
),
flagged AS (
    SELECT *,
        coalesce(PurchaseContractDate < ListingContractDate, false) AS contract_before_listing_flag,
        coalesce(DaysOnMarket < 0, false) AS negative_timeline_flag,
        (Latitude IS NULL OR Longitude IS NULL) AS missing_coords,
        (coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false)) AS sentinel_coords,
        coalesce(Longitude > 0, false) AS cal_coords,
        (coalesce(StateOrProvince IN ('CA', 'California'), false)
         OR coalesce(starts_with(PostalCode, '9'), false)) AS is_california
    FROM valid
),
listing_rows AS (
    SELECT *, CASE WHEN LivingArea <> 0 THEN ListPrice / LivingArea END AS ListPricePerSqFt
    FROM flagged
    WHERE NOT contract_before_listing_flag AND NOT negative_timeline_flag AND NOT missing_coords
      AND NOT sentinel_coords AND NOT cal_coords AND is_california
      AND (LivingArea IS NULL OR LivingArea > 0)
      AND (Latitude IS NULL OR coalesce(Longitude BETWEEN -124 AND -114, false))
      AND (DaysOnMarket IS NULL OR DaysOnMarket >= 0)
)
SELECT CountyOrParish, median(ListPrice) AS ListPrice, avg(DaysOnMarket) AS DaysOnMarket,
       CAST(count(ListingKey) AS BIGINT) AS Active_Listings
FROM listing_rows WHERE CountyOrParish IS NOT NULL
GROUP BY CountyOrParish
