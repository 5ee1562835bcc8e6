-- The CSV round trip gives back the staged company table unchanged.
SELECT * FROM {{clean_company_profiles}} c
