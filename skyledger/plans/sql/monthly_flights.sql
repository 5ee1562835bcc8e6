-- Monthly flights per company: counter totals plus sheet group totals, from 2019, positive only.
WITH d AS (SELECT s.company_id, last_day(c.date) AS month_end, c.flights
           FROM {{clean_daily_traffic}} c JOIN airport_sites s USING (airport_code)),
sh AS (SELECT s.company_id, last_day(f.month) AS month_end, f.amount AS flights
       FROM {{monthly_traffic_from_sheets}} f
       JOIN airport_sites s ON s.airport_code = trim(regexp_extract(f.airport, '\(([^,)]*)', 1))
       WHERE f.category = 'Flugbewegungen (an + ab)' AND strpos(f.airport, ' Gruppe (') > 0)
SELECT company_id, month_end, sum(flights)::BIGINT AS flights
FROM (SELECT * FROM d UNION ALL SELECT * FROM sh)
GROUP BY company_id, month_end
HAVING month_end >= DATE '2019-01-01' AND sum(flights) > 0
