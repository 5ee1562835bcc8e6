-- Every extra copy of a fully repeated case row.
WITH g AS (SELECT location, continent, report_date, total_cases, new_cases, stringency_index, population,
                  count(*) AS k
           FROM case_reports GROUP BY ALL)
SELECT location, continent, report_date, total_cases, new_cases, stringency_index, population
FROM g, range(1, k) WHERE k > 1
