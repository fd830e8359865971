-- Rows flagged for negative days on market.
WITH stacked AS (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
)
SELECT feed, ListingKey, SourceFile, SourceLine, DaysOnMarket, coalesce(DaysOnMarket < 0, false) AS negative_timeline_flag FROM stacked
