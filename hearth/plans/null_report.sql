-- Null count and percentage of every column of each residential feed.
WITH l AS (SELECT * FROM listing_feed WHERE PropertyType = 'Residential'),
     s AS (SELECT * FROM sold_feed WHERE PropertyType = 'Residential'),
lc AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM l) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
sc AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM s) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
both_feeds AS (
    SELECT 'listing' AS feed, column_name, non_null, (SELECT count(*) FROM l) AS total FROM lc
    UNION ALL
    SELECT 'sold', column_name, non_null, (SELECT count(*) FROM s) FROM sc)
SELECT feed, column_name, CAST(total - non_null AS BIGINT) AS Counts,
       CASE WHEN total > 0 THEN 100.0 * (total - non_null) / total END AS Percentage
FROM both_feeds
