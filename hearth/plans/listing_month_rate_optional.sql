-- Each feed row with its listing month's mean rate.
WITH rates AS (
    SELECT strftime(observation_date, '%Y-%m') AS year_month, avg(MORTGAGE30US) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY 1),
stacked AS (
    SELECT 'listing' AS feed, ListingKey, SourceFile, SourceLine, ListingContractDate FROM listing_feed
    UNION ALL
    SELECT 'sold', ListingKey, SourceFile, SourceLine, ListingContractDate FROM sold_feed)
SELECT feed, ListingKey, SourceFile, SourceLine, r.rate_30yr_fixed
FROM stacked LEFT JOIN rates r
  ON r.year_month = strftime(try_strptime(ListingContractDate, '%Y-%m-%d'), '%Y-%m')
