-- Listed companies with accepted profile records, phones split, copies removed.
WITH r AS (SELECT * FROM {{extract_profile_records}} p WHERE NOT rejected
           AND ticker IN (SELECT symbol FROM {{search_symbols}} s))
SELECT DISTINCT ticker, company_name, profile, industry, addressl1, addressl2,
       CASE WHEN phone IS NULL THEN NULL WHEN strpos(phone, '.') = 0 THEN phone
            ELSE split_part(phone, '.', 1) END AS phone_prefix,
       CASE WHEN strpos(phone, '.') = 0 THEN NULL
            ELSE replace(substr(phone, strpos(phone, '.') + 1), '.', '') END AS phone,
       website
FROM r
