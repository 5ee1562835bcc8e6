-- Trading days, close range and close standard deviation per ticker and month.
SELECT ticker, last_day(date) AS month_end, count(*) AS days, min(close) AS min_close,
       max(close) AS max_close, stddev_samp(close) AS sd_close
FROM {{clean_share_prices}} p WHERE date IS NOT NULL GROUP BY ticker, last_day(date)
