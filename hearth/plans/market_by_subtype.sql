-- Median list price, median price per square foot and mean days per subtype, combined feed.
WITH rates AS (
    SELECT strftime(observation_date, '%Y-%m') AS year_month, avg(MORTGAGE30US) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY 1),
stacked AS (
    SELECT 1 AS feed_rank, * FROM listing_feed
    UNION ALL BY NAME
    SELECT 2 AS feed_rank, * FROM sold_feed),
latest AS (
    SELECT * FROM stacked WHERE PropertyType = 'Residential'
    QUALIFY row_number() OVER (PARTITION BY ListingKey
                               ORDER BY feed_rank DESC, SourceFile DESC, SourceLine DESC) = 1),
kept AS (
    SELECT *, CASE WHEN LivingArea <> 0 THEN ClosePrice / LivingArea END AS PPSF
    FROM latest WHERE ListPrice > 0 AND LivingArea > 0)
SELECT PropertySubType, median(ListPrice) AS ListPrice, median(PPSF) AS PPSF,
       avg(DaysOnMarket) AS DaysOnMarket
FROM kept WHERE PropertySubType IS NOT NULL GROUP BY PropertySubType
