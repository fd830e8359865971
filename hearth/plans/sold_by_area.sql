-- Sales measures per county and major area of cleaned sales.
WITH rates AS (
    SELECT strftime(observation_date, '%Y-%m') AS year_month,
           avg(MORTGAGE30US) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY 1
),
parsed_sold AS (
    SELECT * REPLACE (
        CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP) AS ListingContractDate,
        CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) AS PurchaseContractDate,
        CAST(try_strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP) AS CloseDate)
    FROM sold_feed WHERE PropertyType = 'Residential'
),
latest AS (
    SELECT * FROM parsed_sold
    QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY SourceFile DESC, SourceLine DESC) = 1
),
valid AS (
    SELECT * FROM latest
    WHERE ListingKey IS NOT NULL AND ClosePrice IS NOT NULL AND CloseDate IS NOT NULL
      AND City IS NOT NULL AND LivingArea IS NOT NULL
      AND ClosePrice > 0 AND LivingArea > 0 AND DaysOnMarket >= 0
      AND BedroomsTotal >= 0 AND BathroomsTotalInteger >= 0
),
flagged AS (
    SELECT *,
        coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
        coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
        coalesce(DaysOnMarket < 0, false) AS negative_timeline_flag,
        (Latitude IS NULL OR Longitude IS NULL) AS missing_coords,
        (coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false)) AS sentinel_coords,
        coalesce(Longitude > 0, false) AS cal_coords,
        (coalesce(StateOrProvince IN ('CA', 'California'), false)
         OR coalesce(starts_with(PostalCode, '9'), false)) AS is_california
    FROM valid
),
sold_rows AS (
    SELECT *, CASE WHEN LivingArea <> 0 THEN ClosePrice / LivingArea END AS PricePerSqFt,
           strftime(CloseDate, '%Y-%m') AS YrMo
    FROM flagged
    WHERE NOT listing_after_close_flag AND NOT purchase_after_close_flag
      AND NOT negative_timeline_flag AND NOT missing_coords AND NOT sentinel_coords
      AND NOT cal_coords AND is_california
)
SELECT CountyOrParish, MLSAreaMajor, median(ClosePrice) AS ClosePrice, median(PricePerSqFt) AS PricePerSqFt,
       avg(DaysOnMarket) AS DaysOnMarket, CAST(count(ListingKey) AS BIGINT) AS ListingKey
FROM sold_rows WHERE CountyOrParish IS NOT NULL AND MLSAreaMajor IS NOT NULL
GROUP BY CountyOrParish, MLSAreaMajor
