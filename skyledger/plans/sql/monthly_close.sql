-- Mean close per ticker and calendar month of the cleaned prices.
SELECT ticker, last_day(date) AS month_end, avg(close) AS close
FROM {{clean_share_prices}} p WHERE date IS NOT NULL GROUP BY ticker, last_day(date)
