-- Fifty equal-width bin counts of nine columns per residential feed.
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
r AS (
    SELECT feed, column_name,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v WHERE x IS NOT NULL GROUP BY ALL),
b AS (
    SELECT v.feed, v.column_name, CAST(least(floor((x - lo) / ((hi - lo) / 50)), 49) AS INTEGER) AS bin
    FROM v JOIN r USING (feed, column_name) WHERE x IS NOT NULL),
grid AS (SELECT feed, column_name, lo, hi, CAST(unnest(range(50)) AS INTEGER) AS bin FROM r)
SELECT g.feed, g.column_name, g.bin, lo + g.bin * (hi - lo) / 50 AS lower,
       lo + (g.bin + 1) * (hi - lo) / 50 AS upper, CAST(count(b.bin) AS BIGINT) AS count
FROM grid g LEFT JOIN b ON g.feed = b.feed AND g.column_name = b.column_name AND g.bin = b.bin
GROUP BY g.feed, g.column_name, g.bin, lo, hi
