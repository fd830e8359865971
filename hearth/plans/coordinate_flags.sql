-- Rows flagged for missing, zero or positive-longitude coordinates.
WITH stacked AS (
    SELECT *, 'listing' AS feed FROM listing_feed
    UNION ALL BY NAME
    SELECT *, 'sold' AS feed FROM sold_feed
)
SELECT feed, ListingKey, SourceFile, SourceLine, Latitude, Longitude, (Latitude IS NULL OR Longitude IS NULL) AS missing_coords,
       (coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false)) AS sentinel_coords,
       coalesce(Longitude > 0, false) AS cal_coords
FROM stacked
