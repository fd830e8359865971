-- Year, month and yyyy-MM of the close (sold) or listing (listing) date.
WITH stacked AS (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
),
d AS (SELECT feed, ListingKey, SourceFile, SourceLine, try_strptime(CASE WHEN feed = 'sold' THEN CloseDate ELSE ListingContractDate END, '%Y-%m-%d') AS t FROM stacked)
SELECT feed, ListingKey, SourceFile, SourceLine, CAST(year(t) AS INTEGER) AS Year, CAST(month(t) AS INTEGER) AS Month,
       strftime(t, '%Y-%m') AS YrMo FROM d
