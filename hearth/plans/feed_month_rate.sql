-- Each feed row's close (sold) or listing (listing) month and that month's mean rate.
WITH rates AS (
    SELECT strftime(observation_date, '%Y-%m') AS year_month,
           avg(MORTGAGE30US) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY 1
),
stacked AS (
    SELECT 'listing' AS feed, ListingKey, SourceFile, SourceLine,
           strftime(try_strptime(ListingContractDate, '%Y-%m-%d'), '%Y-%m') AS year_month
    FROM listing_feed
    UNION ALL
    SELECT 'sold', ListingKey, SourceFile, SourceLine,
           strftime(try_strptime(CloseDate, '%Y-%m-%d'), '%Y-%m')
    FROM sold_feed)
SELECT s.feed, s.ListingKey, s.SourceFile, s.SourceLine, s.year_month, r.rate_30yr_fixed
FROM stacked s LEFT JOIN rates r USING (year_month)
