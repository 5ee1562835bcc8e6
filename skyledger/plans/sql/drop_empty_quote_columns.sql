-- Share of NULL or '-' cells per quote column, and whether the column is dropped.
WITH s AS (
    SELECT unnest(['ticker', 'quote_date', 'open', 'high', 'low', 'close', 'adj_close', 'volume']) AS column_name,
           unnest([avg((ticker IS NULL OR ticker = '-')::INT), avg((quote_date IS NULL OR quote_date = '-')::INT),
                   avg((open IS NULL OR open = '-')::INT), avg((high IS NULL OR high = '-')::INT),
                   avg((low IS NULL OR low = '-')::INT), avg((close IS NULL OR close = '-')::INT),
                   avg((adj_close IS NULL OR adj_close = '-')::INT), avg((volume IS NULL OR volume = '-')::INT)])
           AS placeholder_share
    FROM share_quotes)
SELECT column_name, placeholder_share, placeholder_share >= 1 OR placeholder_share > 0.5 AS dropped FROM s
