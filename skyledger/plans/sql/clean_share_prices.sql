-- Typed prices: notices out, cast, row-mean fill, dedup, spike mask, ticker-mean fill.
WITH keep AS (
    SELECT * FROM share_quotes
    WHERE NOT (coalesce(ticker LIKE '%Close%' OR ticker LIKE '%Dividend%', FALSE)
            OR coalesce(quote_date LIKE '%Close%' OR quote_date LIKE '%Dividend%', FALSE)
            OR coalesce(open LIKE '%Close%' OR open LIKE '%Dividend%', FALSE)
            OR coalesce(high LIKE '%Close%' OR high LIKE '%Dividend%', FALSE)
            OR coalesce(low LIKE '%Close%' OR low LIKE '%Dividend%', FALSE)
            OR coalesce(close LIKE '%Close%' OR close LIKE '%Dividend%', FALSE)
            OR coalesce(adj_close LIKE '%Close%' OR adj_close LIKE '%Dividend%', FALSE)
            OR coalesce(volume LIKE '%Close%' OR volume LIKE '%Dividend%', FALSE))),
typed AS (
    SELECT ticker, try_strptime(trim(quote_date), '%b %d, %Y')::DATE AS date,
           nullif(try_cast(trim(open) AS DOUBLE), 'NaN'::DOUBLE) AS o,
           nullif(try_cast(trim(high) AS DOUBLE), 'NaN'::DOUBLE) AS h,
           nullif(try_cast(trim(low) AS DOUBLE), 'NaN'::DOUBLE) AS l,
           nullif(try_cast(trim(close) AS DOUBLE), 'NaN'::DOUBLE) AS c,
           nullif(try_cast(trim(adj_close) AS DOUBLE), 'NaN'::DOUBLE) AS a
    FROM keep),
rm AS (
    SELECT ticker, date, o, h, l, c, a,
           (coalesce(o, 0) + coalesce(h, 0) + coalesce(l, 0) + coalesce(c, 0))
           / nullif((o IS NOT NULL)::INT + (h IS NOT NULL)::INT + (l IS NOT NULL)::INT + (c IS NOT NULL)::INT, 0) AS m
    FROM typed),
filled AS (
    SELECT DISTINCT ticker, date, coalesce(o, m) AS o, coalesce(h, m) AS h, coalesce(l, m) AS l,
           coalesce(c, m) AS c, a FROM rm),
masked AS (
    SELECT ticker, date,
           CASE WHEN o > 500 THEN NULL ELSE o END AS o, CASE WHEN h > 500 THEN NULL ELSE h END AS h,
           CASE WHEN l > 500 THEN NULL ELSE l END AS l, CASE WHEN c > 500 THEN NULL ELSE c END AS c, a
    FROM filled),
means AS (SELECT ticker, avg(o) mo, avg(h) mh, avg(l) ml, avg(c) mc, avg(a) ma FROM masked GROUP BY ticker),
f2 AS (
    SELECT m.ticker, m.date, coalesce(o, mo) AS open, coalesce(h, mh) AS high, coalesce(l, ml) AS low,
           coalesce(c, mc) AS close, coalesce(a, ma) AS adj_close
    FROM masked m JOIN means USING (ticker))
SELECT ticker, date, open, high, low, close, adj_close,
       (coalesce(open, 0) + coalesce(high, 0) + coalesce(low, 0) + coalesce(close, 0) + coalesce(adj_close, 0))
       / nullif((open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT
                + (close IS NOT NULL)::INT + (adj_close IS NOT NULL)::INT, 0) AS average
FROM f2
