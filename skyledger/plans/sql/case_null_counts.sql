-- Missing and present counts per location.
SELECT location, count(*) AS rows,
       count(*) - count(continent) AS continent_nulls, count(continent) AS continent_present,
       count(*) - count(nullif(total_cases, 'NaN'::DOUBLE)) AS total_cases_nulls,
       count(nullif(total_cases, 'NaN'::DOUBLE)) AS total_cases_present,
       count(*) - count(nullif(new_cases, 'NaN'::DOUBLE)) AS new_cases_nulls,
       count(nullif(new_cases, 'NaN'::DOUBLE)) AS new_cases_present,
       count(*) - count(nullif(stringency_index, 'NaN'::DOUBLE)) AS stringency_index_nulls,
       count(nullif(stringency_index, 'NaN'::DOUBLE)) AS stringency_index_present
FROM case_reports GROUP BY location
