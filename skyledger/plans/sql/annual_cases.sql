-- Yearly new cases per site country.
SELECT country, year(date)::INT AS year, sum(new_cases) AS new_cases
FROM {{daily_cases}} d GROUP BY country, year(date)
