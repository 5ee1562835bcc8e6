-- Rating names with no exact company name, and the company equal up to case, spaces and punctuation.
WITH c AS {{clean_company_profiles}},
names AS (SELECT DISTINCT airport FROM {{esg_ratings}} e WHERE airport IS NOT NULL
          AND airport NOT IN (SELECT company_name FROM c WHERE company_name IS NOT NULL)),
keys AS (SELECT lower(regexp_replace(company_name, '[^\p{L}\p{N}]', '', 'g')) AS k, min(company_name) AS candidate
         FROM c GROUP BY 1)
SELECT n.airport, keys.candidate FROM names n
LEFT JOIN keys ON keys.k = lower(regexp_replace(n.airport, '[^\p{L}\p{N}]', '', 'g'))
