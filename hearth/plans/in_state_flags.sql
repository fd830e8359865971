-- California by exact state text or a postal code starting with 9.
WITH stacked AS (
    SELECT 'listing' AS feed, ListingKey, SourceFile, SourceLine, StateOrProvince, PostalCode FROM listing_feed
    UNION ALL
    SELECT 'sold', ListingKey, SourceFile, SourceLine, StateOrProvince, PostalCode FROM sold_feed)
SELECT *, (coalesce(StateOrProvince IN ('CA', 'California'), false)
           OR coalesce(starts_with(PostalCode, '9'), false)) AS is_california
FROM stacked
