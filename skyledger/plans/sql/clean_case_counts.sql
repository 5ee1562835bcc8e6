-- Cleaned case rows: no roll-ups, no sparse locations, no copies, forward fills.
WITH cr AS (SELECT location, continent, report_date, nullif(total_cases, 'NaN'::DOUBLE) AS total_cases,
                   nullif(new_cases, 'NaN'::DOUBLE) AS new_cases,
                   nullif(stringency_index, 'NaN'::DOUBLE) AS stringency_index, population FROM case_reports),
rollup AS (SELECT DISTINCT location FROM cr WHERE continent IS NULL),
sparse AS (SELECT location FROM cr GROUP BY location HAVING count(total_cases) < 400),
kept AS (SELECT DISTINCT * FROM cr
         WHERE location NOT IN (SELECT location FROM rollup) AND location NOT IN (SELECT location FROM sparse)),
t AS (SELECT location AS country, continent, try_strptime(trim(report_date), '%Y-%m-%d')::DATE AS date,
             total_cases, new_cases, stringency_index,
             CASE WHEN regexp_full_match(population, '[0-9]+') THEN population END AS population FROM kept),
f AS (SELECT country, continent, date,
             last_value(total_cases IGNORE NULLS) OVER w AS total_cases,
             coalesce(new_cases, 0) AS new_cases,
             last_value(stringency_index IGNORE NULLS) OVER w AS stringency_index,
             (last_value(population IGNORE NULLS) OVER w)::DOUBLE AS population
      FROM t WINDOW w AS (PARTITION BY country ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, population / 1000000 AS population_mio FROM f
