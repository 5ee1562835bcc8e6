-- Quote rows failing the typed schema, with the first failing check.
SELECT ticker, quote_date,
       CASE WHEN try_strptime(trim(quote_date), '%b %d, %Y') IS NULL THEN 'date' ELSE 'price' END AS reason
FROM share_quotes
WHERE try_strptime(trim(quote_date), '%b %d, %Y') IS NULL
   OR (open IS NOT NULL AND try_cast(trim(open) AS DOUBLE) IS NULL)
   OR (high IS NOT NULL AND try_cast(trim(high) AS DOUBLE) IS NULL)
   OR (low IS NOT NULL AND try_cast(trim(low) AS DOUBLE) IS NULL)
   OR (close IS NOT NULL AND try_cast(trim(close) AS DOUBLE) IS NULL)
   OR (adj_close IS NOT NULL AND try_cast(trim(adj_close) AS DOUBLE) IS NULL)
