-- Both feeds stacked by column name.
SELECT * FROM listing_feed UNION ALL BY NAME SELECT * FROM sold_feed
