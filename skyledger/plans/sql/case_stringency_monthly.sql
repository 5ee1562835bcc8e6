-- Mean stringency and new cases per site country and month.
SELECT country, last_day(date) AS month_end, avg(stringency_index) AS mean_stringency, sum(new_cases) AS new_cases
FROM {{clean_case_counts}} c WHERE country IN (SELECT country FROM airport_sites)
GROUP BY country, last_day(date)
