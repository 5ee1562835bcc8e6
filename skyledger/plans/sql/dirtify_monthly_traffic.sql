-- Dirty monthly layer: zero rows copied, every 40th amount x5, every 24th blanked.
WITH f AS {{monthly_traffic_from_sheets}},
g AS (SELECT *, row_number() OVER (ORDER BY company_name, airport, category, month, amount) - 1 AS g FROM f),
d AS (SELECT * FROM g UNION ALL SELECT * FROM g WHERE amount = 0)
SELECT company_name, airport, category, month,
       CASE WHEN g % 24 = 0 THEN NULL WHEN g % 40 = 0 THEN amount * 5 ELSE amount END AS amount
FROM d
