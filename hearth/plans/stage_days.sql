-- Whole days from listing to contract and from contract to close.
WITH stacked AS (
    SELECT 'listing' AS feed, ListingKey, SourceFile, SourceLine, ListingContractDate,
           PurchaseContractDate, CloseDate FROM listing_feed
    UNION ALL
    SELECT 'sold', ListingKey, SourceFile, SourceLine, ListingContractDate,
           PurchaseContractDate, CloseDate FROM sold_feed)
SELECT feed, ListingKey, SourceFile, SourceLine,
       CAST(date_diff('day', try_strptime(ListingContractDate, '%Y-%m-%d'),
                      try_strptime(PurchaseContractDate, '%Y-%m-%d')) AS INTEGER) AS ListingToContractDays,
       CAST(date_diff('day', try_strptime(PurchaseContractDate, '%Y-%m-%d'),
                      try_strptime(CloseDate, '%Y-%m-%d')) AS INTEGER) AS ContractToCloseDays
FROM stacked
