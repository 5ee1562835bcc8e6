-- Stored quote values that do not parse as their intended type.
WITH cells AS (
    SELECT unnest(['quote_date', 'open', 'high', 'low', 'close', 'adj_close', 'volume']) AS column_name,
           unnest([quote_date, open, high, low, close, adj_close, volume]) AS value
    FROM share_quotes)
SELECT column_name, value, count(*) AS count FROM cells
WHERE value IS NOT NULL AND CASE WHEN column_name = 'quote_date'
                                 THEN try_strptime(trim(value), '%b %d, %Y') IS NULL
                                 ELSE try_cast(trim(value) AS DOUBLE) IS NULL END
GROUP BY column_name, value
