-- CO2 scope 1-3 totals per company and year.
WITH s AS (SELECT e.*, st.company_id FROM {{environment_indicators}} e
           JOIN (SELECT DISTINCT lower(trim(site_name)) AS label, company_id FROM airport_sites) st
             ON lower(trim(e.airport)) = st.label
           WHERE indicator IN ('CO2 emissions, scope 1', 'CO2 emissions, scope 2', 'CO2 emissions, scope 3'))
SELECT company_id, coalesce(sum(v2018), 0) AS co2_2018, coalesce(sum(v2019), 0) AS co2_2019,
       coalesce(sum(v2020), 0) AS co2_2020
FROM s GROUP BY company_id
