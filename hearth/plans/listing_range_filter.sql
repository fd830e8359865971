-- Listings passing the null-tolerant area, longitude and days rules.
SELECT * FROM listing_feed
WHERE (LivingArea IS NULL OR LivingArea > 0)
  AND (Latitude IS NULL OR coalesce(Longitude BETWEEN -124 AND -114, false))
  AND (DaysOnMarket IS NULL OR DaysOnMarket >= 0)
