-- Residential sales pruned, rate-enriched, parsed, deduplicated and gap-filled.
WITH rates AS (
    SELECT strftime(observation_date, '%Y-%m') AS year_month,
           avg(MORTGAGE30US) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY 1
),
s_res AS (
    SELECT * EXCLUDE (FireplacesTotal, BuilderName),
           strftime(try_strptime(CloseDate, '%Y-%m-%d'), '%Y-%m') AS year_month
    FROM sold_feed WHERE PropertyType = 'Residential'
),
s_parsed AS (
    SELECT * REPLACE (
        CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP) AS ListingContractDate,
        CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) AS PurchaseContractDate,
        CAST(try_strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP) AS CloseDate,
        CAST(coalesce(try_strptime(ContractStatusChangeDate, '%Y-%m-%dT%H:%M:%S'),
                      try_strptime(ContractStatusChangeDate, '%Y-%m-%d')) AS TIMESTAMP) AS ContractStatusChangeDate)
    FROM s_res LEFT JOIN rates USING (year_month)
),
s_latest AS (
    SELECT * FROM s_parsed
    QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY SourceFile DESC, SourceLine DESC) = 1
),
s_filled AS (
    SELECT * REPLACE (
        coalesce(GarageSpaces, 0) AS GarageSpaces, coalesce(ParkingTotal, 0) AS ParkingTotal,
        coalesce(PoolPrivateYN, false) AS PoolPrivateYN, coalesce(ViewYN, false) AS ViewYN,
        coalesce(CoolingYN, false) AS CoolingYN, coalesce(HeatingYN, false) AS HeatingYN,
        coalesce(ArchitectureStyle, 'Unknown') AS ArchitectureStyle, coalesce(Heating, 'Unknown') AS Heating,
        coalesce(Cooling, 'Unknown') AS Cooling, coalesce(WaterSource, 'Unknown') AS WaterSource)
    FROM s_latest WHERE ListingKey IS NOT NULL AND ClosePrice IS NOT NULL AND CloseDate IS NOT NULL AND City IS NOT NULL
),
s_med AS (SELECT median(LotSizeArea) AS __lot, median(YearBuilt) AS __year FROM s_filled),
s_prepared AS (
    SELECT * EXCLUDE (__lot, __year) REPLACE (
        coalesce(LotSizeArea, __lot) AS LotSizeArea, coalesce(YearBuilt, __year) AS YearBuilt)
    FROM s_filled CROSS JOIN s_med
)
SELECT * FROM s_prepared
