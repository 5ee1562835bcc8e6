-- Yearly new cases per million inhabitants, population taken on the year's last date.
WITH y AS (SELECT country, year(date)::INT AS year, sum(new_cases) AS new_cases,
                  arg_max(population_mio, date) AS population_mio
           FROM {{clean_case_counts}} c GROUP BY country, year(date))
SELECT country, year, new_cases, population_mio,
       CASE WHEN population_mio <> 0 THEN new_cases / population_mio END AS per_million FROM y
