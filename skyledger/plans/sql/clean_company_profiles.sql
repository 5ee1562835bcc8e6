-- Cleaned profiles: normalised names, split phones, no copies, repaired countries.
WITH p AS (
    SELECT DISTINCT company_id, regexp_replace(trim(company_name), ' A\.G\.$', ' AG') AS company_name,
           ticker, profile, industry, addressl1, addressl2, country,
           CASE WHEN phone IS NULL THEN NULL WHEN strpos(phone, '.') = 0 THEN phone
                ELSE split_part(phone, '.', 1) END AS phone_prefix,
           CASE WHEN strpos(phone, '.') = 0 THEN NULL
                ELSE replace(substr(phone, strpos(phone, '.') + 1), '.', '') END AS phone,
           website
    FROM airport_operators),
first AS (SELECT company_id, min(country) AS site_country FROM airport_sites GROUP BY company_id),
chk AS (SELECT p.*, EXISTS (SELECT 1 FROM airport_sites s WHERE s.company_id = p.company_id
                                                          AND s.country = p.country) AS ok FROM p)
SELECT chk.company_id, company_name, ticker, profile, industry, addressl1, addressl2,
       CASE WHEN ok THEN NULL ELSE chk.country END AS addressl3,
       CASE WHEN ok THEN chk.country ELSE f.site_country END AS country,
       phone_prefix, phone, website
FROM chk LEFT JOIN first f ON chk.company_id = f.company_id
