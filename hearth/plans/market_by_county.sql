-- Median list price, median price per square foot and mean days per county, combined feed.
WITH rates AS (
    SELECT strftime(observation_date, '%Y-%m') AS year_month,
           avg(MORTGAGE30US) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY 1
),
stacked AS (
    SELECT 1 AS feed_rank, * FROM listing_feed
    UNION ALL BY NAME
    SELECT 2 AS feed_rank, * FROM sold_feed
),
parsed AS (
    SELECT * REPLACE (
        CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP) AS ListingContractDate,
        CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) AS PurchaseContractDate,
        CAST(try_strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP) AS CloseDate,
        CAST(coalesce(try_strptime(ContractStatusChangeDate, '%Y-%m-%dT%H:%M:%S'),
                      try_strptime(ContractStatusChangeDate, '%Y-%m-%d')) AS TIMESTAMP) AS ContractStatusChangeDate)
    FROM stacked WHERE PropertyType = 'Residential'
),
latest AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (PARTITION BY ListingKey
                               ORDER BY feed_rank DESC, SourceFile DESC, SourceLine DESC) = 1
),
kept AS (
    SELECT * REPLACE (coalesce(GarageSpaces, 0) AS GarageSpaces, coalesce(ParkingTotal, 0) AS ParkingTotal,
                      coalesce(FireplacesTotal, 0) AS FireplacesTotal),
           strftime(ListingContractDate, '%Y-%m') AS year_month
    FROM latest WHERE ListPrice > 0 AND LivingArea > 0
),
market AS (
    SELECT * EXCLUDE (year_month),
        CASE WHEN OriginalListPrice <> 0 THEN ClosePrice / OriginalListPrice END AS PriceRatio,
        CASE WHEN OriginalListPrice <> 0 THEN ClosePrice / OriginalListPrice END AS CloseToOriginalListRatio,
        CASE WHEN LivingArea <> 0 THEN ClosePrice / LivingArea END AS PPSF,
        strftime(coalesce(CloseDate, ListingContractDate), '%Y-%m') AS YrMo,
        CAST(floor(epoch_us(PurchaseContractDate - ListingContractDate) / 86400000000) AS INTEGER) AS ListingToContractDays,
        CAST(floor(epoch_us(CloseDate - PurchaseContractDate) / 86400000000) AS INTEGER) AS ContractToCloseDays
    FROM kept LEFT JOIN rates USING (year_month)
)
SELECT CountyOrParish, median(ListPrice) AS ListPrice, median(PPSF) AS PPSF, avg(DaysOnMarket) AS DaysOnMarket
FROM market WHERE CountyOrParish IS NOT NULL GROUP BY CountyOrParish
