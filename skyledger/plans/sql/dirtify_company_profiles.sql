-- Dirty layer: the smallest company id copied, the largest loses its ticker.
WITH c AS {{clean_company_profiles}},
ids AS (SELECT min(company_id) AS lo, max(company_id) AS hi FROM c),
marked AS (SELECT c.company_id, company_name, country, phone,
                  CASE WHEN c.company_id = ids.hi THEN NULL ELSE ticker END AS ticker,
                  c.company_id = ids.lo AS copy
           FROM c, ids)
SELECT company_id, company_name, ticker, country, phone FROM marked
UNION ALL
SELECT company_id, company_name, ticker, country, phone FROM marked WHERE copy
