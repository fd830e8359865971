-- yyyy-MM of the close date, else of the listing date.
WITH stacked AS (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
)
SELECT feed, ListingKey, SourceFile, SourceLine, strftime(coalesce(try_strptime(CloseDate, '%Y-%m-%d'),
                                try_strptime(ListingContractDate, '%Y-%m-%d')), '%Y-%m') AS YrMo
FROM stacked
