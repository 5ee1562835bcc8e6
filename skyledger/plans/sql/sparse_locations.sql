-- Locations with fewer than 400 non-null total cases.
SELECT location, count(nullif(total_cases, 'NaN'::DOUBLE)) AS present FROM case_reports GROUP BY location
HAVING count(nullif(total_cases, 'NaN'::DOUBLE)) < 400
