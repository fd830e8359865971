-- Violations of each quality rule per feed, over all rows.
WITH s AS (
    SELECT try_strptime(ListingContractDate, '%Y-%m-%d') AS l, try_strptime(PurchaseContractDate, '%Y-%m-%d') AS p,
           try_strptime(CloseDate, '%Y-%m-%d') AS c, * FROM sold_feed),
l AS (
    SELECT try_strptime(ListingContractDate, '%Y-%m-%d') AS l, try_strptime(PurchaseContractDate, '%Y-%m-%d') AS p,
           * FROM listing_feed),
common(feed, rule, violations, rows) AS (
    SELECT 'sold', r, v, n FROM (
        SELECT count(*) AS n,
               count(*) FILTER (WHERE l > c) AS a, count(*) FILTER (WHERE l > p) AS b,
               count(*) FILTER (WHERE p > c) AS d, count(*) FILTER (WHERE DaysOnMarket < 0) AS e,
               count(*) FILTER (WHERE Latitude IS NULL OR Longitude IS NULL) AS f,
               count(*) FILTER (WHERE Latitude = 0 OR Longitude = 0) AS g,
               count(*) FILTER (WHERE Longitude > 0) AS h,
               count(*) FILTER (WHERE NOT (coalesce(StateOrProvince IN ('CA', 'California'), false)
                                 OR coalesce(starts_with(PostalCode, '9'), false))) AS i
        FROM s) UNPIVOT (v FOR r IN (a AS 'listing_after_close_flag', b AS 'listing_after_contract_flag',
            d AS 'purchase_after_close_flag', e AS 'negative_timeline_flag', f AS 'missing_coords',
            g AS 'sentinel_coords', h AS 'cal_coords', i AS 'not_california'))
    UNION ALL
    SELECT 'listing', r, v, n FROM (
        SELECT count(*) AS n, count(*) FILTER (WHERE p < l) AS a,
               count(*) FILTER (WHERE DaysOnMarket < 0) AS e,
               count(*) FILTER (WHERE Latitude IS NULL OR Longitude IS NULL) AS f,
               count(*) FILTER (WHERE Latitude = 0 OR Longitude = 0) AS g,
               count(*) FILTER (WHERE Longitude > 0) AS h,
               count(*) FILTER (WHERE NOT (coalesce(StateOrProvince IN ('CA', 'California'), false)
                                 OR coalesce(starts_with(PostalCode, '9'), false))) AS i
        FROM l) UNPIVOT (v FOR r IN (a AS 'contract_before_listing_flag', e AS 'negative_timeline_flag',
            f AS 'missing_coords', g AS 'sentinel_coords', h AS 'cal_coords', i AS 'not_california')))
SELECT feed, rule, CAST(violations AS BIGINT) AS violations, CAST(rows AS BIGINT) AS rows FROM common
