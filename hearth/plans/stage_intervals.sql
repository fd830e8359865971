-- Listing-to-contract and contract-to-close intervals of every sold row.
SELECT 'sold' AS feed, ListingKey, SourceFile, SourceLine,
       CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) - CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP) AS ListingToContractDays,
       CAST(try_strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP) - CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) AS ContractToCloseDays
FROM sold_feed
