-- All-time close statistics per ticker of the cleaned prices.
SELECT ticker, avg(close) AS mean_share_price, max(close) AS max_share_price, min(close) AS min_share_price
FROM {{clean_share_prices}} p GROUP BY ticker
