-- Rows per feed and rows left without a rate after the monthly join.
WITH rates AS (
    SELECT strftime(observation_date, '%Y-%m') AS year_month,
           avg(MORTGAGE30US) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY 1
),
stacked AS (
    SELECT 'listing' AS feed, strftime(try_strptime(ListingContractDate, '%Y-%m-%d'), '%Y-%m') AS year_month
    FROM listing_feed
    UNION ALL
    SELECT 'sold', strftime(try_strptime(CloseDate, '%Y-%m-%d'), '%Y-%m') FROM sold_feed)
SELECT feed, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.rate_30yr_fixed IS NULL) AS BIGINT) AS missing_rate
FROM stacked s LEFT JOIN rates r USING (year_month)
GROUP BY feed
