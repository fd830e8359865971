-- The listing feed without repeated-header copies.
SELECT * EXCLUDE (ListPrice_1) FROM listing_feed
