-- Sold rows inside the close-price interquartile fences of all sold rows.
WITH q AS (SELECT quantile_cont(ClosePrice, 0.25) AS q1, quantile_cont(ClosePrice, 0.75) AS q3 FROM sold_feed)
SELECT sold_feed.* FROM sold_feed, q
WHERE ClosePrice BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
