-- Box-plot statistics of nine columns per residential feed.
WITH s AS (SELECT * FROM sold_feed WHERE PropertyType = 'Residential'),
     l AS (SELECT * FROM listing_feed WHERE PropertyType = 'Residential'),
v AS (
    SELECT 'listing' AS feed, 'ClosePrice' AS column_name, CAST(ClosePrice AS DOUBLE) AS x FROM l
    UNION ALL SELECT 'listing' AS feed, 'ListPrice' AS column_name, CAST(ListPrice AS DOUBLE) AS x FROM l
    UNION ALL SELECT 'listing' AS feed, 'OriginalListPrice' AS column_name, CAST(OriginalListPrice AS DOUBLE) AS x FROM l
    UNION ALL SELECT 'listing' AS feed, 'LivingArea' AS column_name, CAST(LivingArea AS DOUBLE) AS x FROM l
    UNION ALL SELECT 'listing' AS feed, 'LotSizeAcres' AS column_name, CAST(LotSizeAcres AS DOUBLE) AS x FROM l
    UNION ALL SELECT 'listing' AS feed, 'BedroomsTotal' AS column_name, CAST(BedroomsTotal AS DOUBLE) AS x FROM l
    UNION ALL SELECT 'listing' AS feed, 'BathroomsTotalInteger' AS column_name, CAST(BathroomsTotalInteger AS DOUBLE) AS x FROM l
    UNION ALL SELECT 'listing' AS feed, 'DaysOnMarket' AS column_name, CAST(DaysOnMarket AS DOUBLE) AS x FROM l
    UNION ALL SELECT 'listing' AS feed, 'YearBuilt' AS column_name, CAST(YearBuilt AS DOUBLE) AS x FROM l
    UNION ALL SELECT 'sold' AS feed, 'ClosePrice' AS column_name, CAST(ClosePrice AS DOUBLE) AS x FROM s
    UNION ALL SELECT 'sold' AS feed, 'ListPrice' AS column_name, CAST(ListPrice AS DOUBLE) AS x FROM s
    UNION ALL SELECT 'sold' AS feed, 'OriginalListPrice' AS column_name, CAST(OriginalListPrice AS DOUBLE) AS x FROM s
    UNION ALL SELECT 'sold' AS feed, 'LivingArea' AS column_name, CAST(LivingArea AS DOUBLE) AS x FROM s
    UNION ALL SELECT 'sold' AS feed, 'LotSizeAcres' AS column_name, CAST(LotSizeAcres AS DOUBLE) AS x FROM s
    UNION ALL SELECT 'sold' AS feed, 'BedroomsTotal' AS column_name, CAST(BedroomsTotal AS DOUBLE) AS x FROM s
    UNION ALL SELECT 'sold' AS feed, 'BathroomsTotalInteger' AS column_name, CAST(BathroomsTotalInteger AS DOUBLE) AS x FROM s
    UNION ALL SELECT 'sold' AS feed, 'DaysOnMarket' AS column_name, CAST(DaysOnMarket AS DOUBLE) AS x FROM s
    UNION ALL SELECT 'sold' AS feed, 'YearBuilt' AS column_name, CAST(YearBuilt AS DOUBLE) AS x FROM s),
q AS (
    SELECT feed, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v WHERE x IS NOT NULL GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.feed, f.column_name, q1, median, q3, lower_fence, upper_fence,
       min(x) FILTER (WHERE x >= lower_fence) AS lower_whisker,
       max(x) FILTER (WHERE x <= upper_fence) AS upper_whisker,
       CAST(count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) AS BIGINT) AS outside
FROM v JOIN f USING (feed, column_name) WHERE x IS NOT NULL
GROUP BY f.feed, f.column_name, q1, median, q3, lower_fence, upper_fence
