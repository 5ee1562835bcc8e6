-- CO2 per company, scope and year, long.
WITH s AS (SELECT e.*, st.company_id, right(indicator, 1)::INT AS scope FROM {{environment_indicators}} e
           JOIN (SELECT DISTINCT lower(trim(site_name)) AS label, company_id FROM airport_sites) st
             ON lower(trim(e.airport)) = st.label
           WHERE indicator IN ('CO2 emissions, scope 1', 'CO2 emissions, scope 2', 'CO2 emissions, scope 3')),
l AS (SELECT company_id, scope, unnest([2017, 2018, 2019, 2020]) AS year, unnest([v2017, v2018, v2019, v2020]) AS v FROM s)
SELECT company_id, scope, year, sum(v) AS co2 FROM l WHERE v IS NOT NULL GROUP BY company_id, scope, year
