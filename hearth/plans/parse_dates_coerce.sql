-- Both feeds with the four date columns parsed; bad text becomes null.
WITH stacked AS (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
)
SELECT * REPLACE (CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP) AS ListingContractDate,
                  CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) AS PurchaseContractDate,
                  CAST(try_strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP) AS CloseDate, CAST(coalesce(try_strptime(ContractStatusChangeDate, '%Y-%m-%dT%H:%M:%S'), try_strptime(ContractStatusChangeDate, '%Y-%m-%d')) AS TIMESTAMP) AS ContractStatusChangeDate)
FROM stacked
