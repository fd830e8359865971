-- Both feeds with optional features defaulted.
WITH stacked AS (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
)
SELECT * REPLACE (
    coalesce(GarageSpaces, 0) AS GarageSpaces, coalesce(ParkingTotal, 0) AS ParkingTotal,
    coalesce(FireplacesTotal, 0) AS FireplacesTotal,
    coalesce(PoolPrivateYN, false) AS PoolPrivateYN, coalesce(ViewYN, false) AS ViewYN,
    coalesce(CoolingYN, false) AS CoolingYN, coalesce(HeatingYN, false) AS HeatingYN,
    coalesce(ArchitectureStyle, 'Unknown') AS ArchitectureStyle, coalesce(Heating, 'Unknown') AS Heating,
    coalesce(Cooling, 'Unknown') AS Cooling, coalesce(WaterSource, 'Unknown') AS WaterSource)
FROM stacked
