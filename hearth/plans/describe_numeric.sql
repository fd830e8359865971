-- Count, mean, sample std, min, quartiles and max of key columns per residential feed.
WITH s AS (SELECT * FROM sold_feed WHERE PropertyType = 'Residential'),
     l AS (SELECT * FROM listing_feed WHERE PropertyType = 'Residential'),
v AS (
    SELECT 'sold' AS feed, 'ClosePrice' AS column_name, ClosePrice AS x FROM s
    UNION ALL SELECT 'sold', 'ListPrice', ListPrice FROM s
    UNION ALL SELECT 'sold', 'DaysOnMarket', DaysOnMarket FROM s
    UNION ALL SELECT 'listing', 'ClosePrice', ClosePrice FROM l
    UNION ALL SELECT 'listing', 'LivingArea', LivingArea FROM l
    UNION ALL SELECT 'listing', 'DaysOnMarket', DaysOnMarket FROM l)
SELECT feed, column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY feed, column_name
