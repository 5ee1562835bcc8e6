-- Daily new cases of countries hosting a company site.
SELECT country, date, new_cases FROM {{clean_case_counts}} c
WHERE country IN (SELECT country FROM airport_sites)
