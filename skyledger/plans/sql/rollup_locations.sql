-- Locations with rows lacking a continent.
SELECT location, count(*) AS null_continent_rows FROM case_reports WHERE continent IS NULL GROUP BY location
