-- Quote rows with a NULL in any column.
SELECT * FROM share_quotes
WHERE ticker IS NULL OR quote_date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
   OR close IS NULL OR adj_close IS NULL OR volume IS NULL
