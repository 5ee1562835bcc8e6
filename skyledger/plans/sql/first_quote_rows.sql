-- Newest five quotes per ticker among rows whose date parses.
WITH d AS (SELECT ticker, try_strptime(trim(quote_date), '%b %d, %Y')::DATE AS date, close, open FROM share_quotes),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, close ASC NULLS LAST, open ASC NULLS LAST) AS rank
      FROM d WHERE date IS NOT NULL)
SELECT ticker, date, rank::INT AS rank, close FROM r WHERE rank <= 5
