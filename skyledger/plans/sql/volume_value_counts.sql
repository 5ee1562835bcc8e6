-- Frequency of each non-null volume text.
SELECT volume AS value, count(*) AS count FROM share_quotes WHERE volume IS NOT NULL GROUP BY volume
