-- Sold rows flagged for listing or contract dates after the close date.
SELECT 'sold' AS feed, ListingKey, SourceFile, SourceLine,
       coalesce(CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP) > CAST(try_strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP), false) AS listing_after_close_flag,
       coalesce(CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP) > CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP), false) AS listing_after_contract_flag,
       coalesce(CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) > CAST(try_strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP), false) AS purchase_after_close_flag
FROM sold_feed
