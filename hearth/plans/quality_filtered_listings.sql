-- Listing rows passing every timeline, coordinate and state rule, with their flags.
WITH f AS (
    SELECT *,
        coalesce(CAST(try_strptime(PurchaseContractDate, '%Y-%m-%d') AS TIMESTAMP) < CAST(try_strptime(ListingContractDate, '%Y-%m-%d') AS TIMESTAMP), false) AS contract_before_listing_flag,
        coalesce(DaysOnMarket < 0, false) AS negative_timeline_flag,
        (Latitude IS NULL OR Longitude IS NULL) AS missing_coords,
        (coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false)) AS sentinel_coords,
        coalesce(Longitude > 0, false) AS cal_coords,
        (coalesce(StateOrProvince IN ('CA', 'California'), false)
         OR coalesce(starts_with(PostalCode, '9'), false)) AS is_california
    FROM listing_feed)
SELECT * FROM f WHERE NOT (contract_before_listing_flag OR negative_timeline_flag
                           OR missing_coords OR sentinel_coords OR cal_coords) AND is_california
