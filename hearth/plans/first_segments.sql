-- First five groups in ascending key order of each sold segment summary.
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
),
s_rows AS (
    SELECT *,
        coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
        coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
        coalesce(DaysOnMarket < 0, false) AS negative_timeline_flag,
        (Latitude IS NULL OR Longitude IS NULL) AS missing_coords,
        (coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false)) AS sentinel_coords,
        coalesce(Longitude > 0, false) AS cal_coords,
        (coalesce(StateOrProvince IN ('CA', 'California'), false)
         OR coalesce(starts_with(PostalCode, '9'), false)) AS is_california
    FROM s_prepared
    WHERE LivingArea IS NOT NULL AND ClosePrice > 0 AND LivingArea > 0 AND DaysOnMarket >= 0
      AND BedroomsTotal >= 0 AND BathroomsTotalInteger >= 0
),
s_derived AS (
    SELECT *,
        CASE WHEN OriginalListPrice <> 0 THEN ClosePrice / OriginalListPrice END AS PriceRatio,
        CASE WHEN LivingArea <> 0 THEN ClosePrice / LivingArea END AS PricePerSqFt,
        CAST(year(CloseDate) AS INTEGER) AS Year, CAST(month(CloseDate) AS INTEGER) AS Month,
        strftime(CloseDate, '%Y-%m') AS YrMo,
        CASE WHEN OriginalListPrice <> 0 THEN ClosePrice / OriginalListPrice END AS CloseToOriginalListRatio,
        PurchaseContractDate - ListingContractDate AS ListingToContractDays,
        CloseDate - PurchaseContractDate AS ContractToCloseDays
    FROM s_rows
    WHERE NOT listing_after_close_flag AND NOT purchase_after_close_flag
      AND NOT negative_timeline_flag AND NOT missing_coords AND NOT sentinel_coords
      AND NOT cal_coords AND is_california
),
s_q AS (
    SELECT quantile_cont(ClosePrice, [0.25, 0.75]) AS __qc,
           quantile_cont(LivingArea, [0.25, 0.75]) AS __ql,
           quantile_cont(DaysOnMarket, [0.25, 0.75]) AS __qd
    FROM s_derived
),
s_flagged AS (
    SELECT * EXCLUDE (__qc, __ql, __qd),
        NOT coalesce(ClosePrice BETWEEN __qc[1] - 1.5 * (__qc[2] - __qc[1]) AND __qc[2] + 1.5 * (__qc[2] - __qc[1]), false) AS closeprice_outlier_flag,
        NOT coalesce(LivingArea BETWEEN __ql[1] - 1.5 * (__ql[2] - __ql[1]) AND __ql[2] + 1.5 * (__ql[2] - __ql[1]), false) AS livingarea_outlier_flag,
        NOT coalesce(DaysOnMarket BETWEEN __qd[1] - 1.5 * (__qd[2] - __qd[1]) AND __qd[2] + 1.5 * (__qd[2] - __qd[1]), false) AS dom_outlier_flag
    FROM s_derived CROSS JOIN s_q
),
sub AS (SELECT PropertySubType, median(ClosePrice) AS ClosePrice, median(PricePerSqFt) AS PricePerSqFt,
       avg(DaysOnMarket) AS DaysOnMarket, CAST(count(ListingKey) AS BIGINT) AS ListingKey
FROM s_flagged WHERE PropertySubType IS NOT NULL GROUP BY PropertySubType),
area AS (SELECT CountyOrParish, MLSAreaMajor, median(ClosePrice) AS ClosePrice, median(PricePerSqFt) AS PricePerSqFt,
       avg(DaysOnMarket) AS DaysOnMarket, CAST(count(ListingKey) AS BIGINT) AS ListingKey
FROM s_flagged WHERE CountyOrParish IS NOT NULL AND MLSAreaMajor IS NOT NULL GROUP BY CountyOrParish, MLSAreaMajor),
office AS (SELECT ListOfficeName, BuyerOfficeName, median(ClosePrice) AS ClosePrice, median(PricePerSqFt) AS PricePerSqFt,
       avg(DaysOnMarket) AS DaysOnMarket, CAST(count(ListingKey) AS BIGINT) AS ListingKey
FROM s_flagged WHERE ListOfficeName IS NOT NULL AND BuyerOfficeName IS NOT NULL GROUP BY ListOfficeName, BuyerOfficeName)
SELECT * FROM (SELECT 'subtype' AS summary, PropertySubType AS key1, CAST(NULL AS VARCHAR) AS key2, ClosePrice, PricePerSqFt, DaysOnMarket, ListingKey
               FROM sub ORDER BY PropertySubType COLLATE "C" LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'area', CountyOrParish, MLSAreaMajor, ClosePrice, PricePerSqFt, DaysOnMarket, ListingKey
               FROM area ORDER BY CountyOrParish COLLATE "C", MLSAreaMajor COLLATE "C" LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'office_pair', ListOfficeName, BuyerOfficeName, ClosePrice, PricePerSqFt, DaysOnMarket, ListingKey
               FROM office ORDER BY ListOfficeName COLLATE "C", BuyerOfficeName COLLATE "C" LIMIT 5)
