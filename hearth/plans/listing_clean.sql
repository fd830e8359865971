-- Cleaned residential listings with a positive price.
WITH rates AS (
    SELECT strftime(observation_date, '%Y-%m') AS year_month,
           avg(MORTGAGE30US) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY 1
),
l_res AS (
    SELECT * EXCLUDE (FireplacesTotal, BuilderName, ListPrice_1),
           strftime(try_strptime(ListingContractDate, '%Y-%m-%d'), '%Y-%m') AS year_month
    FROM listing_feed WHERE PropertyType = 'Residential'
),
l_parsed AS (
    SELECT * REPLACE (
        CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP) AS ListingContractDate,
        CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) AS PurchaseContractDate,
        CAST(try_strptime(CloseDate, '%Y-%m-%d') AS TIMESTAMP) AS CloseDate,
        CAST(coalesce(try_strptime(ContractStatusChangeDate, '%Y-%m-%dT%H:%M:%S'),
                      try_strptime(ContractStatusChangeDate, '%Y-%m-%d')) AS TIMESTAMP) AS ContractStatusChangeDate)
    FROM l_res LEFT JOIN rates USING (year_month)
),
l_latest AS (
    SELECT * FROM l_parsed
    QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY SourceFile DESC, SourceLine DESC) = 1
),
l_filled AS (
    SELECT * REPLACE (
        coalesce(GarageSpaces, 0) AS GarageSpaces, coalesce(ParkingTotal, 0) AS ParkingTotal,
        coalesce(PoolPrivateYN, false) AS PoolPrivateYN, coalesce(ViewYN, false) AS ViewYN,
        coalesce(CoolingYN, false) AS CoolingYN, coalesce(HeatingYN, false) AS HeatingYN,
        coalesce(ArchitectureStyle, 'Unknown') AS ArchitectureStyle, coalesce(Heating, 'Unknown') AS Heating,
        coalesce(Cooling, 'Unknown') AS Cooling, coalesce(WaterSource, 'Unknown') AS WaterSource)
    FROM l_latest WHERE ListingKey IS NOT NULL AND ListPrice IS NOT NULL AND City IS NOT NULL
),
l_med AS (SELECT median(LotSizeArea) AS __lot, median(YearBuilt) AS __year FROM l_filled),
l_prepared AS (
    SELECT * EXCLUDE (__lot, __year) REPLACE (
        coalesce(LotSizeArea, __lot) AS LotSizeArea, coalesce(YearBuilt, __year) AS YearBuilt)
    FROM l_filled CROSS JOIN l_med
),
l_rows AS (
    SELECT *,
        coalesce(PurchaseContractDate < ListingContractDate, false) AS contract_before_listing_flag,
        coalesce(DaysOnMarket < 0, false) AS negative_timeline_flag,
        (Latitude IS NULL OR Longitude IS NULL) AS missing_coords,
        (coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false)) AS sentinel_coords,
        coalesce(Longitude > 0, false) AS cal_coords,
        (coalesce(StateOrProvince IN ('CA', 'California'), false)
         OR coalesce(starts_with(PostalCode, '9'), false)) AS is_california
    FROM l_prepared
    WHERE LivingArea IS NOT NULL AND ListPrice > 0 AND LivingArea > 0 AND DaysOnMarket >= 0 AND BedroomsTotal >= 0 AND BathroomsTotalInteger >= 0
),
l_derived AS (
    SELECT *,
        CAST(year(ListingContractDate) AS INTEGER) AS Year,
        CAST(month(ListingContractDate) AS INTEGER) AS Month,
        strftime(ListingContractDate, '%Y-%m') AS YrMo,
        CASE WHEN LivingArea <> 0 THEN ListPrice / LivingArea END AS ListPricePerSqFt
    FROM l_rows
    WHERE NOT contract_before_listing_flag AND NOT negative_timeline_flag AND NOT missing_coords
      AND NOT sentinel_coords AND NOT cal_coords AND is_california
      AND (LivingArea IS NULL OR LivingArea > 0)
      AND (Latitude IS NULL OR coalesce(Longitude BETWEEN -124 AND -114, false))
      AND (DaysOnMarket IS NULL OR DaysOnMarket >= 0)
)
SELECT * FROM l_derived
