-- Missing lot size and year built filled with their own feed's exact median.
WITH stacked AS (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
),
m AS (SELECT feed, median(LotSizeArea) AS __lot, median(YearBuilt) AS __year FROM stacked GROUP BY feed)
SELECT * EXCLUDE (__lot, __year) REPLACE (coalesce(LotSizeArea, __lot) AS LotSizeArea,
                                          coalesce(YearBuilt, __year) AS YearBuilt)
FROM stacked JOIN m USING (feed)
