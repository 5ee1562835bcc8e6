-- First and last close per ticker and year (rows on one date averaged) and the change.
WITH d AS (SELECT ticker, date, avg(close) AS close FROM {{clean_share_prices}} p
           WHERE date IS NOT NULL GROUP BY ticker, date),
y AS (SELECT ticker, year(date)::INT AS year, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
      FROM d GROUP BY ticker, year(date))
SELECT ticker, year, first_close, last_close, last_close / first_close - 1 AS change FROM y
